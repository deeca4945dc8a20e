"""Order MinHash: document fingerprints that follow edit distance.

A text's k-mers are runs of ``WORDS`` words, or of characters where a script or a long run has no
spaces, numbered by occurrence so that repeats count. All are
hashed onto a ring. ``ENTRIES`` evenly spaced points of the ring each stand for one order of the
k-mers: the minimal two are the next two from there on. They are put in text order and hashed
together, so an entry survives an edit only if both k-mers do and keep their order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORDS = 3
ENTRIES = 64
# Characters of scripts that don't put spaces between words, and how long a word of any other may be.
UNSPACED = r"[\x{E00}-\x{10FFFF}&&[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}]]"
LONGEST_WORD = 40
# Bits of a packed k-mer that hold its place, from 1, so that no k-mer equals a point of the ring.
PLACE_BITS = 28


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and use it in ``body``."""
    return F.transform(F.array(value), body)[0]


def _hash_of(kmer: Column) -> Column:
    return F.shiftright(kmer, PLACE_BITS)


def _packed(hashed: Column, place: Column) -> Column:
    """A k-mer as one number that sorts by hash, then by place in the text."""
    return hashed.bitwiseAND(F.lit(-1 << PLACE_BITS)) + place


def _numbered(kmers: Column) -> Column:
    """Give every repeat of a k-mer among sorted ones a hash of its own, by its occurrence number."""
    repeats = lambda k: _hash_of(F.get(kmers, k)).eqNullSafe(_hash_of(F.get(kmers, k - 1)))
    firsts = F.filter(kmers, lambda x, k: ~repeats(k))

    def number(again: Column) -> Column:
        """``again`` has the indexes of all repeats; those of one k-mer are consecutive."""
        opens = F.filter(F.sequence(F.lit(0), F.size(again) - 1),
                         lambda j: ~F.get(again, j).eqNullSafe(F.get(again, j - 1) + 1))
        run = lambda starts: F.flatten(F.transform(starts, lambda first, r: F.transform(
            F.sequence(first, F.coalesce(F.get(starts, r + 1), F.size(again)) - 1),
            lambda j: _packed(F.xxhash64(_hash_of(F.get(kmers, F.get(again, j))), j - first),
                              F.get(kmers, F.get(again, j)).bitwiseAND(F.lit((1 << PLACE_BITS) - 1))))))
        return _let(opens, run)

    indexes = F.filter(F.sequence(F.lit(0), F.size(kmers) - 1), repeats)
    return _let(firsts, lambda once: F.when(F.size(once) == F.size(kmers), once).otherwise(
        F.sort_array(F.concat(once, _let(indexes, number)))))


def _entries(kmers: Column) -> Column:
    """Sorted k-mers to one value for each point of the ring."""
    points = [p * (2 ** 64 // ENTRIES) for p in range(-ENTRIES // 2, ENTRIES // 2)]
    place = lambda x: x.bitwiseAND(F.lit((1 << PLACE_BITS) - 1))

    def value(start: Column) -> Column:
        first, second = (F.get(kmers, (start + k) % F.size(kmers)) for k in (0, 1))
        both = F.when(place(first) <= place(second), F.xxhash64(_hash_of(first), _hash_of(second))).otherwise(
            F.xxhash64(_hash_of(second), _hash_of(first)))
        return F.substring(F.hex(both), -4, 4)

    def read(ring: Column) -> Column:
        """Where a point stands among all, less the points before it, is where its k-mers begin."""
        at = F.filter(F.sequence(F.lit(0), F.size(ring) - 1), lambda i: place(F.get(ring, i)) == 0)
        return F.transform(at, lambda i, k: value(i - k))

    return _let(F.sort_array(F.concat(kmers, F.lit(points).cast("array<long>"))), read)


def _symbols(text: Column) -> Column:
    """The words of a text; characters of unspaced scripts and of overlong words stand alone."""
    apart = F.split(text, rf"\s|(?<={UNSPACED})|(?={UNSPACED})")
    cut = F.flatten(F.transform(apart, lambda w: F.when(F.length(w) > LONGEST_WORD, F.split(w, "")).otherwise(F.array(w))))
    return F.when(text.rlike(rf"{UNSPACED}|\S{{{LONGEST_WORD + 1}}}"), cut).otherwise(F.split(text, r"\s"))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text, ``ENTRIES`` groups of four hex digits. Null counts as empty."""
    words = F.transform(_symbols(F.coalesce(text, F.lit(""))), lambda w: F.xxhash64(w))
    kmers = _let(words, lambda w: F.transform(w, lambda x, i: _packed(
        F.xxhash64(x, *[F.get(w, i + k) for k in range(1, WORDS)]), i + 1)))
    return F.array_join(_let(_let(F.sort_array(kmers), _numbered), _entries), "")


def likeness(a: Column, b: Column) -> Column:
    """The share of entries that two fingerprints have in common."""
    same = lambda i: F.substr(a, i * 4 + 1, F.lit(4)) == F.substr(b, i * 4 + 1, F.lit(4))
    return F.size(F.filter(F.sequence(F.lit(0), F.lit(ENTRIES - 1)), same)) / float(ENTRIES)


def with_next(docs: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>``: the value of the next row in descending order of id; the first follows the last.

    Ids are cut into ranges by approximate quantiles, and a copy of each range's first row goes to the
    end of the range before it. So whole rows are shuffled once, and no task sees more than its range.
    Rows with equal ids follow each other in the order of their hash; null ids come last.
    """
    spark = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx(id_col, [k / ranges for k in range(1, ranges)], 20 * ranges)).first()[0]
    cuts = sorted(set(cuts or []))
    cut = F.array(*[F.lit(c) for c in cuts]).cast("array<long>")
    place = F.coalesce(F.size(F.filter(cut, lambda c: c < F.col(id_col))), F.lit(0))
    place = F.when(F.col(id_col).isNull(), 0).otherwise(place)
    heads = docs.select(F.col(id_col).alias("id"), place.alias("r")).groupBy("r").agg(
        F.max("id").alias("id")).orderBy("r").collect()
    # The first row of each range also ends the range above it; the very first row ends the lowest.
    guests = {h["id"]: up["r"] for h, up in zip(heads, heads[1:] + heads[:1]) if h["id"] is not None}
    own = F.struct(place.alias("r"), F.lit(False).alias("guest"))
    if guests:
        table = F.create_map(*[F.lit(x) for pair in guests.items() for x in pair])
        goes = F.element_at(table, F.col(id_col))
        copies = F.when(goes.isNull(), F.array(own)).otherwise(
            F.array(own, F.struct(goes.alias("r"), F.lit(True).alias("guest"))))
    else:
        copies = F.array(own)
    order = Window.partitionBy("_at.r").orderBy("_at.guest", F.col(id_col).desc_nulls_last(), F.xxhash64(*columns))
    return docs.withColumn("_at", F.explode(copies)).withColumns(
        {f"next_{c}": F.lead(c).over(order) for c in columns}).where("not _at.guest").drop("_at")


def edited_fingerprints(spark, base: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, and how alike they and the next one's are.

    The edited text has the last third replaced by as much of the next document's beginning.
    """
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("fingerprint", fingerprint(F.col("text")))
    both = with_next(docs, "doc_id", ["text", "fingerprint"]).withColumn("n_chars", F.length("text").cast("long"))
    third = F.floor(F.col("n_chars") / 3).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), F.col("n_chars").cast("int") - third), F.substr("next_text", F.lit(1), third))
    return both.select("doc_id", "n_chars", "fingerprint", "next_fingerprint", edited.alias("edited")).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
        fingerprint(F.col("edited")).alias("edited_fingerprint"), "next_fingerprint").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
