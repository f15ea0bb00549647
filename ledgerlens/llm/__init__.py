"""Operators that prepare text for training language models: filters, near-duplicate
removal, decontamination, classifiers, fingerprints and source mixing.

``queries`` applies each of them to a folder of tables; ``corpus_pipeline`` at the top of
the repository chains five of them.
"""
