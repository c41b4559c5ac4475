"""Corpus preparation for language-model training.

Each module holds one operator over a frame of documents, vectors, pages or
token files; the ``*_table`` functions apply it to a whole stored table and take
``(spark, location)``.  Operators keep working tables in the shared folder that
``spark.checkpoint.dir`` names, so a lost executor costs only its own tasks.
"""
