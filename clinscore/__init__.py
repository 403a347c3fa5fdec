"""clinscore: profile, repair, train on and score patient-measurement tables with Spark.

The package works on DataFrames end to end:

* ``sources``   - reading uploaded CSV lines, message logs (as batch tables or streams),
                  synthetic record generation and publishing records as JSON messages.
* ``functions`` - column expressions: hashing, JSON payload decoding/encoding, result text.
* ``operators`` - table operators: profiling, zero repair, splits, model fitting and
                  evaluation, message-log bookkeeping.
* ``streaming`` - Structured Streaming jobs that score and monitor a message stream.
* ``plans``     - the end-to-end jobs, each a function of ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
