"""keelson: Spark jobs for a customer-and-order data platform and the models and agent built on it.

The package turns landed CSV records into curated customer and order tables, keeps
type-2 customer history and an incremental customer mart, runs the platform's
data-quality checks, monitors scoring models (health, alerts, promotion gates) and
scores the order-analyst agent (usage alerts, evaluation runs).

Layout:

* ``keelson.functions`` - Column expressions (parsing, trimming, formatting, hashing, time).
* ``keelson.sources``   - table readers, CSV/JSON stages and table sinks.
* ``keelson.operators`` - DataFrame -> DataFrame operators, one module per domain.
* ``keelson.streaming`` - Structured Streaming jobs (file landing, incremental loads, alerts).
* ``keelson.plans``     - runnable jobs that take ``(spark, tables_dir)``, read the
  platform's tables and compose operators.
* ``keelson.session``   - a session with the settings the jobs expect at scale.
"""

__version__ = "0.1.0"
