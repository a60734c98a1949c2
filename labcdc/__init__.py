"""labcdc: laboratory change-data gateway and landing tables on Apache Spark.

Broker messages carrying request, sample and clinical records are routed,
decoded, validated and normalized into keyed object writes, with quarantine,
audit and notification tables; landing-folder files become raw and
latest-state tables.  Operators are plain DataFrame functions shared by
batch jobs (:mod:`labcdc.plans.queries`) and Structured Streaming jobs
(:mod:`labcdc.streaming`).
"""
