"""Corpus preprocessing for language model training.

==================  ==========================================================================
Module              Purpose
==================  ==========================================================================
``warc``            Write web pages to WARC archives and read archives as a table of chunks
``url_filter``      Classify pages by host and path rules, with a naive Bayes fallback
``quality``         Select documents similar to a target corpus by importance resampling
``exact_dedup``     Find exact duplicates by length, prefix and digest
``near_dedup``      Find near duplicates with MinHash signatures and a multi-index Hamming join
``line_dedup``      Deduplicate lines, paragraphs and long passages, keeping the first
``decontamination`` Detect benchmark contamination with an Aho-Corasick automaton
``personal_data``   Detect PII (email, IP address, card and phone number) with a BiLSTM-CRF
``secrets``         Detect keys, tokens and passwords with a linear-chain CRF
``mixing``          Mix sources to target weights by weighted fair queueing
``sharding``        Split a corpus into shards, minimizing the largest shard size
``collocations``    Mine phrases by counting frequency-ranked pairs in directly addressed tiles
``whitening``       Whiten embeddings using pivoted Cholesky factorization and one-sided Jacobi
==================  ==========================================================================

Operators accept any DataFrame that has the required input columns. Those that annotate rows
return the input columns plus their result columns. A result column replaces an input column of
the same name; no other name collisions are possible. ``queries`` applies each operator to a
directory of tables.

Nothing else in the library imports this package.
"""
