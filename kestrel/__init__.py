"""kestrel: recommendation, time-series and token-stream analytics on Spark.

Every public function takes and returns DataFrames (or starts a streaming
query) so that Catalyst plans the whole job; nothing is collected to the
driver except model metrics.

Subpackages:

* ``sources``   - text loaders with a quarantine, catalog tables, Kafka records.
* ``functions`` - column expressions: strict number and date parsing, tokenisers.
* ``operators`` - ratings clean-up, cosine similarity, top-k, collaborative
  filtering, window sums, evaluation and ALS model selection.
* ``plans``     - end-to-end jobs that read a folder of tables by name.
* ``streaming`` - Structured Streaming jobs with checkpointed state.
"""

__version__ = "0.1.0"
