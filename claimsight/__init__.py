"""claimsight: Spark-native cleaning, reporting and readmission modelling for hospital claims.

The package is organised by role:

* ``functions``  - column expressions (rounding, strict dates, text, seeded hashing, labels)
* ``operators``  - generic ``DataFrame -> DataFrame`` building blocks (cleaning, joins,
  aggregates, ranking, time series, defect injection)
* ``sources``    - declared schemas, table readers and writers
* ``plans``      - the claims jobs composed from the operators: cleaning, master table,
  reports, features, models, evaluation, dashboard data, incremental upsert
* ``streaming``  - Structured Streaming landing jobs for claims and billing
"""

__version__ = "0.1.0"
