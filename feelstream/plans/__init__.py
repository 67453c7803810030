"""Query plans over a data folder holding ``comment_log``, ``user_profiles`` and
``emotion_corpus`` as Parquet files. Each public function takes (spark, folder) and returns a
DataFrame; none collects rows to the driver."""
