"""Preparation of text corpora for language-model training.

Each module holds one operation on Spark DataFrames and the job that applies
it to the tables of a source folder:

tokens             byte-level BPE encoding and decoding
repeated_passages  removal of passages that an earlier document already holds
packing            training sequences filled with lexically related documents
fingerprints       one-permutation MinHash fingerprints, in column expressions
toxicity           counterfactually regularised toxicity classifier
near_duplicates    groups of near-duplicate documents
sharding           rendezvous hashing of record keys over weighted shards
urls               URL filter from rules and character language models
vectors            exact top-k inner-product search with quantised bounds
languages          language shares of a document by mixture inference
fingerprint_groups groups of documents with nearly equal SimHash fingerprints
phrases            phrases whose words stand together, by rolling hashes
periodic_runs      stretches that repeat a few words, by suffix trees
"""
