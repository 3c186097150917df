"""txnflow: Spark jobs for a customer card-transaction feed.

The feed moves through four stages: daily CSV drops are cleaned into a typed
Parquet table, the clean rows are published as keyed JSON messages, a
Structured Streaming job loads the messages into a keyed serving table, and a
set of reports computes dashboard figures and data-quality views from it.

Every job is a plain function over DataFrames, so Catalyst plans the whole
chain; I/O lives in :mod:`txnflow.sources`, row-level expressions in
:mod:`txnflow.functions`, DataFrame-to-DataFrame transforms in
:mod:`txnflow.operators`, multi-step jobs in :mod:`txnflow.plans` and the
streaming consumers in :mod:`txnflow.streaming`.
"""

__version__ = "0.1.0"
