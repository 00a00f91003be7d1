"""Operations for preparing language-model training data at corpus scale.

Each module holds one operation as functions over DataFrames, and the query
that applies it to the tables in a folder:

* ``sentencepiece_nbest``  - subword encoding with ranked alternatives;
* ``source_mixing``        - repeating documents to meet per-source targets;
* ``toxicity``             - subword-based toxicity scores;
* ``token_lengths``        - exact totals for every context length;
* ``fingerprints``         - winnowed fingerprints of texts;
* ``language_model``       - backoff scores from corpus n-gram counts;
* ``vector_search``        - exact inner-product top-k;
* ``near_duplicates``      - groups of near-identical documents;
* ``token_files``          - token ids stored as searchable bit-planes;
* ``repeated_passages``    - passages that recur across documents;
* ``manifest``             - a root digest of the dataset and proofs of rows;
* ``conversation_repair``  - cheapest repair of damaged conversations;
* ``simhash``              - groups of documents with close fingerprints.

``text``, ``graph`` and ``storage`` hold what several of them share.
"""
