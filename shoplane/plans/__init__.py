"""Named jobs: each function takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder holding the shop's tables as ``<name>.parquet``.
Jobs whose purpose includes a side effect (publishing records, saving a
snapshot, logging events) perform it in a fresh folder under the session's
checkpoint root and return what they wrote, read back.
"""
