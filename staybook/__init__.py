"""staybook: Spark jobs for arrival/departure event logs.

The worked domain is an animal shelter: raw intake and outcome logs are cleaned
into silver tables, paired into completed stays, and summarised into adoption
metrics, long stays and monthly capacity trends.  Around that sit data-quality
checks, profiling, reconciliation, entity sampling and streaming variants.

Layout:
    functions/  Column -> Column expressions (ages, breeds, dates, null tokens)
    sources/    readers and writers (CSV export lines, named tables, CSV export)
    operators/  DataFrame -> DataFrame building blocks
    plans/      jobs of (spark, source_dir) that read the logs and run an operator chain
    streaming/  Structured Streaming versions of the capacity and stay jobs
"""

__version__ = "0.1.0"
