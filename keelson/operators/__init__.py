"""DataFrame -> DataFrame operators, grouped by domain.

* ``cleanse``  - typing and normalizing landed records, dead-letter routing.
* ``changes``  - merges, change sets, incremental mart refresh, type-2 history.
* ``marts``    - customer order summary, customer mart, segment report.
* ``reports``  - analyst questions, top-k lists, dashboard figures, display formats.
* ``quality``  - column checks, freshness, the declared check suite.
* ``models``   - model registry, approvals, health, alerts, gates, canary routing.
* ``usage``    - agent usage, credits and alert windows over query history.
* ``evals``    - agent reply parsing, judge prompts and scores, grading, verdicts.
"""
