"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and column names and returns a DataFrame:

* ``suffix_dedup``      remove long byte strings that occur earlier in the corpus
* ``simhash``           near-duplicate components by SimHash distance
* ``secret_scan``       credentials by pattern and by character statistics
* ``fingerprints``      mergeable bottom-k sketches of word shingles
* ``bpe``               exact byte-pair encoding and decoding
* ``decontamination``   benchmark passages inside training documents
* ``language_id``       language of each document
* ``toxicity``          abusive documents, misspelled terms included
* ``token_counts``      tokens per document
* ``lm_scoring``        log-probability of each document
* ``packing``           sequences of neighbouring documents for training
* ``fill_in_middle``    texts reordered so that a model learns to fill gaps
* ``whitening``         vectors on their main components, scaled to variance one

``queries`` applies each of them to the tables of a folder.
"""
