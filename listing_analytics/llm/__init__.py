"""Preparation of text corpora for language-model training, on Spark.

Each module holds one operator with its own general interface, and the job that
applies it to a folder of corpus tables:

* ``quality_rules``: learned, readable keep-or-drop rules over text statistics.
* ``quality_model``: an additive quality score from per-feature lookup tables.
* ``near_duplicates``: documents that share most of their word n-grams.
* ``page_text``: main text of web pages, without what a site repeats.
* ``token_counts``, ``merge_dropout``, ``token_files``: tokens counted, sampled
  and stored in compressed files.
* ``sequence_packing``, ``shuffled_shards``: training sequences and shards.
* ``text_search``: exact best matches by BM25.
"""
