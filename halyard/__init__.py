"""halyard: DataFrame operators and jobs for four analytics workloads on Spark.

* market   -- volatility, period and monthly returns, rankings over daily quotes
* events   -- nested JSON event documents flattened to tables and rebuilt again
* climate  -- station clustering, seasonal least-squares fits, climate zones
* posts    -- hashtag trends and lexicon sentiment over a feed of short posts

Operators live in :mod:`halyard.operators` and take and return DataFrames.
Readers and writers are in :mod:`halyard.sources`, reusable column expressions in
:mod:`halyard.functions`, Structured Streaming jobs in :mod:`halyard.streaming`
and runnable end-to-end jobs of signature ``(spark, data_dir)`` in
:mod:`halyard.plans`.
"""

__version__ = "0.1.0"
