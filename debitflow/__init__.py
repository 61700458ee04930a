"""debitflow: payment-collection risk analytics as Spark jobs.

The package turns raw direct-debit collection tables into cleaned payments,
success/failure analyses, leakage-safe history features, risk scores, retry
plans, model evaluation and a governed retry-action ledger.  Every operator is
a DataFrame-in / DataFrame-out function so that Catalyst can prune columns,
push filters into the Parquet scan and choose join strategies.

Layout:
    sources/    table readers with declared schemas, writers and sinks
    functions/  reusable column expressions (dates, rounding, bands, rules)
    operators/  the query operators, grouped by subject
    plans/      end-to-end jobs that read, compute and store tables
    streaming/  Structured Streaming versions of the event jobs
    catalog     one function per named query, taking (spark, source_dir)
"""

__version__ = "0.1.0"
