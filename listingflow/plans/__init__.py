"""Named queries: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder holding the input tables, one Parquet dataset per
table name (``listing_messages``, ``listing_lines``, ``car_listings``,
``listing_cells``, ``stocktrades``).  Streaming queries run their job to the
end of the available input under a fresh folder in ``spark.checkpoint.dir``
and return what the job wrote.
"""
