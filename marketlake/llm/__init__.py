"""Preparing text corpora and embeddings for model training.

Each module holds one operator: a ``DataFrame -> DataFrame`` function with its own general
interface, and beside it the job that applies it to the tables of a folder.

``quality``     keep or reject documents by statistics and boosted trees
``simhash``     near-duplicate documents by 64-bit fingerprints
``pii``         personal data: spans and masking
``mixing``      repeat or thin out sources to reach target weights
``pieces``      SentencePiece ids and back
``language``    language by compression with per-language dictionaries
``toxicity``    calibrated toxicity score
``substrings``  passages that repeat an earlier passage byte for byte
``sharding``    a uniform shuffle of records into shards
``vectors``     near-duplicate embeddings, each compared with all others
``packing``     documents in training sequences of one length
``whitening``   uncorrelated components of embeddings
``spelling``    spelling variants of frequent words
"""
