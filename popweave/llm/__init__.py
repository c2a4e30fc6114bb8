"""Preparing text for language-model training: language, quality, duplicates,
benchmark passages, licences, tokens and likelihoods.

Every operator takes and returns DataFrames. Text is handled in Arrow batches
(``words``), a whole text at a time; only counts, keys and signatures are
shuffled, never every pair or every word of a hot group in one task.
"""
