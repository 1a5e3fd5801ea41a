"""Operations that prepare text corpora for language-model training.

Each module holds one operation on DataFrames and can be used alone;
``queries`` applies them to a folder of Parquet tables.  Python code that
runs inside tasks lives in this package too, so executors must be able to
import it (``--py-files`` or an installed package).
"""
