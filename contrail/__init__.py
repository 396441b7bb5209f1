"""contrail: point-in-time flight and weather features and delay classifiers on Spark.

Sub-packages:

* ``sources``    -- declared-schema scans of the raw inputs, sinks and resumable stages
* ``functions``  -- column expressions (HHMM times, packed weather fields, keys)
* ``operators``  -- generic DataFrame operators (filters, windows, joins, profiling,
                    features, models, evaluation)
* ``plans``      -- the flight and weather stages and reports built from them
* ``streaming``  -- the same work over inputs that arrive as streams
* ``jobs``       -- one function per job, taking a session and an input folder
"""

__version__ = "0.1.0"
