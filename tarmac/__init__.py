"""tarmac: table profiling, cleaning, feature preparation and tree-based
regression on Spark DataFrames.

The package is organised by what a step does:

* ``tarmac.functions``  -- column expressions (number parsing, hashing, ranks)
* ``tarmac.sources``    -- readers and writers (Parquet, CSV, raw text drops)
* ``tarmac.operators``  -- DataFrame -> DataFrame steps (cleaning, profiling,
  features, deliveries, validation, modelling)
* ``tarmac.plans``      -- end-to-end jobs over the flight tables
* ``tarmac.streaming``  -- Structured Streaming versions of the ingest jobs
"""

__version__ = "0.1.0"
