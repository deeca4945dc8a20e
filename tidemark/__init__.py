"""Real-time commerce warehouse on Spark.

Raw app logs and database change records become cleaned facts, dimension tables,
wide order and payment tables and windowed visitor, product and province statistics.
Every operator is a ``DataFrame -> DataFrame`` function that runs the same way on
batch tables and on Structured Streaming inputs, unless its docstring says otherwise.
"""

BUSINESS_TZ = "+08:00"
