"""Preparing text corpora for language-model training.

Each module holds one operator over a ``documents`` table (``doc_id``,
``text``, ``lang``, ``source``, ``n_chars``), ``conversations`` or
``embeddings``, and the job function ``(spark, tables_dir) -> DataFrame`` that applies it to the
whole table:

* ``language_id``    - language by compression against per-language dictionaries
* ``simhash_dedup``  - near-duplicate groups by a trie self-join of fingerprints
* ``packing``        - documents packed into fixed-length token sequences
* ``line_quality``   - line-first cleaning rules
* ``toxicity``       - class-conditional Kneser-Ney models
* ``secrets``        - credentials, and weak parts linked by their neighbours
* ``sharding``       - contiguous shards of minimal largest size
* ``pii``            - personal data labelled by a skip-chain random field
* ``decontaminate``  - benchmark passages found by shared character grams
* ``transcripts``    - speaker roles recovered from transcripts
* ``whitening``      - embeddings whitened along their principal components
* ``conversation_repair`` - cheapest edits that give turns a legal order
* ``embedding_dedup`` - near-duplicate embeddings found in lattice cells

Nothing outside this package imports it.
"""
