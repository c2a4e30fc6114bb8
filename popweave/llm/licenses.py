"""Finding the licence of each file, from its own notice or from its folder.

A file has a licence's notice if some part of it is much like the licence's text, its
usual header or a sentence that grants it. How much is the cosine of TF-IDF vectors,
where words that few files have weigh most. Whole texts and headers are compared with
windows of the file as long as they are, over line ends or within a line, laid where
four words in a row are those of the licence; one in fifty of a window's words must start
such a run. A licence's name or SPDX identifier only says where to look for a short
notice: the line and the sentence around it are compared with the usual sentences, so
an article that mentions a licence is not under it. Of several licences, the one that
explains the most words wins, so a name inside another licence's text does not count.

A file without a notice takes the licence of the nearest folder above it that has one.
A folder has the licence of its licence files (``LICENSE``, ``COPYING``); without such
files, the one that all notices in the folder agree on.

Defined cases: a null or empty text has no notice; of equally good licences the first
in order wins; a folder with different licences has none; a null path is in no folder.
"""

from __future__ import annotations

import re
from importlib.resources import files as package_files
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from popweave.llm import tables
from popweave.llm.words import LETTER_OR_DIGIT, LOWER, SPACE_BYTES, hash_spans, map_batches, split_words, text_of_word, text_slices, window_hashes
from popweave.session import broadcast_if_small, store_rows

# Licences whose whole text is in the folder license_texts.
WHOLE_TEXTS = ["Apache-2.0", "BSD-3-Clause", "CC-BY-SA-4.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-2.0"]
GNU = [("GPL", "General", "2"), ("GPL", "General", "3"), ("LGPL", "Lesser General", "2.1"), ("LGPL", "Lesser General", "3"), ("AGPL", "Affero General", "3")]
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
HEADERS = [
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."
        " You may obtain a copy of the License at",
    ),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
        " If a copy of the MPL was not distributed with this file, You can obtain one at",
    ),
]
GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License"
    " as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
NAMES = [
    ("Apache-2.0", ["Apache License", "Apache License 2.0", "Apache License Version 2.0"]),
    ("Apache-1.1", ["Apache License 1.1", "Apache License Version 1.1", "Apache Software License Version 1.1"]),
    ("BSD-2-Clause", ["BSD 2-Clause", "2-Clause BSD"]),
    ("BSD-3-Clause", ["BSD 3-Clause", "3-Clause BSD", "New BSD License"]),
    ("MIT", ["MIT License"]),
    ("MPL-2.0", ["Mozilla Public License 2.0", "Mozilla Public License v. 2.0", "Mozilla Public License Version 2.0"]),
]
# Sentences that grant a licence.
GRANTS = [
    "{}",
    "License: {}",
    "Licensed under {}",
    "Licensed under the {}",
    "Released under the {}",
    "Distributed under the {}",
    "Available under the {}",
    "Published under the {}",
    *[f"This {work} is licensed under the {{}}" for work in ("work", "project", "software", "page")],
    "This file is licensed under the terms of the {}",
    "This program is distributed under the terms of the {}",
]
SIMILARITY = 0.7
# A short notice has few words that could differ.
SHORT_SIMILARITY = 0.85
LICENSE_FILE = r"(?i)^(licen[cs]e|copying)"
# Words that fewer than one in so many texts have weigh the same.
RAREST = 1 << 12
_SEED = 4
# A window is compared if at least one in so many of its words starts a seed.
_SEED_SHARE = 50


class Reference(NamedTuple):
    """A licence's text or header as hashes of its words in order; ``seeds`` are its
    distinct runs of four words, which start at the words ``places``."""

    license: str
    words: np.ndarray
    seeds: np.ndarray
    places: np.ndarray


def license_texts() -> list[tuple[str, str]]:
    """Whole licences and usual headers."""
    folder = package_files("popweave.llm") / "license_texts"
    texts = {name: (folder / f"{name}.txt").read_text("utf-8") for name in WHOLE_TEXTS}
    # These differ from a text at hand by their name and a few sentences.
    texts["AGPL-3.0"] = re.sub(r"(?i)GNU\s+General", "GNU Affero General", texts["GPL-3.0"])
    texts["BSD-2-Clause"] = re.sub(r"(?s)\n3\. .*?(?=\n\s*\n?THIS SOFTWARE)", "\n", texts["BSD-3-Clause"])
    for short, name in CREATIVE_COMMONS.items():
        texts.setdefault(f"CC-{short}-4.0", texts["CC-BY-SA-4.0"].replace("Attribution-ShareAlike", name).replace("BY-SA", short))
    gnu = [(f"{short}-{version if '.' in version else version + '.0'}", GNU_HEADER.format(name, version)) for short, name, version in GNU]
    return [*sorted(texts.items()), *HEADERS, *gnu]


def license_names() -> list[tuple[str, str]]:
    """Full names and SPDX lines."""
    names = [(license, name) for license, some in NAMES for name in some]
    for short, name, version in GNU:
        license = f"{short}-{version if '.' in version else version + '.0'}"
        for full in (f"GNU {name} Public License", f"GNU {short}", short):
            names += [(license, f"{full} {before}{version}") for before in ("version ", "v", "v. ", "")]
        names += [(license, f"{short}v{version}"), (license, f"version {version} of the GNU {name} Public License")]
    for short, name in CREATIVE_COMMONS.items():
        names += [(f"CC-{short}-4.0", f"CC {short} 4.0"), (f"CC-{short}-4.0", f"{name} 4.0 International")]
    every = dict.fromkeys(license for license, _ in [*license_texts(), *names])
    return names + [(license, f"SPDX-License-Identifier: {license}") for license in every]


def _hashes(text: str) -> np.ndarray:
    texts = next(text_slices(pa.array([text])))
    words = split_words(texts, LETTER_OR_DIGIT)
    return hash_spans(LOWER[texts.data], words.starts, words.ends)


def _reference(license: str, text: str) -> Reference:
    words = _hashes(text)
    return Reference(license, words, *np.unique(window_hashes(words, _SEED), return_index=True))


def _among(values: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value is in a sorted table, and whether it is."""
    if not len(table):
        return np.zeros(len(values), int), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return at, table[at] == values


def _sentences(data: np.ndarray, starts: np.ndarray, line_ends: bool) -> np.ndarray:
    """The number of the sentence, or of the line, that each word is in. Tags and empty
    lines end both; a full stop ends a sentence if white space follows."""
    after = np.r_[data[1:], np.uint8(10)]
    stop = np.isin(data, list(b".!?")) & SPACE_BYTES[after] | np.isin(data, list(b"<>")) | (data == 10) & (line_ends | (after == 10))
    return np.cumsum(stop)[starts]


class Weights(NamedTuple):
    """The inverse document frequency of every word: that of the sorted ``words``,
    and ``rarest`` for all others."""

    words: np.ndarray
    values: np.ndarray
    rarest: float

    def of(self, words: np.ndarray) -> np.ndarray:
        at, found = _among(words, self.words)
        return np.where(found, np.append(self.values, 0.0)[at], self.rarest)


def word_weights(docs: DataFrame) -> Weights:
    """Count in how many texts each word is."""

    def counted(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        for texts in text_slices(batch["text"]):
            words = split_words(texts, LETTER_OR_DIGIT)
            distinct, code = np.unique(hash_spans(LOWER[texts.data], words.starts, words.ends), return_inverse=True)
            pairs = np.sort(text_of_word(words) * max(len(distinct), 1) + code)
            pairs = pairs[np.r_[True, pairs[1:] != pairs[:-1]]] if len(pairs) else pairs
            n = np.bincount(pairs % max(len(distinct), 1), minlength=len(distinct))
            found.append(pa.record_batch({"word": distinct.view(np.int64), "n": n}))
        return pa.Table.from_batches(found).combine_chunks().to_batches()[0] if sum(map(len, found)) else found[0]

    texts = docs.count()
    counts = docs.select("text").mapInArrow(map_batches(counted), "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    common = counts.where(F.col("n") * RAREST > texts).toPandas()
    words = common["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    weight = lambda n: np.log((texts + 2) / (n + 1))
    return Weights(words[order], weight(common["n"].to_numpy(float)[order]), float(weight(texts / RAREST)))


def _compare(window: np.ndarray, reference: np.ndarray, weights: Weights) -> tuple[float, int]:
    """The cosine of two runs of words, and how many words they share."""
    (a, n), (b, m) = (np.unique(words, return_counts=True) for words in (window, reference))
    at, both = _among(a, b)
    v, w = n * weights.of(a), m * weights.of(b)
    length = np.sqrt((v**2).sum() * (w**2).sum())
    return float(v[both] @ w[at[both]] / length) if length else 0.0, int(np.minimum(n[both], m[at[both]]).sum())


def find_notices(docs: DataFrame) -> DataFrame:
    """The rows with ``license`` and ``similarity`` in place of ``text``; the
    licence is null where the text has no notice."""
    references = [_reference(*r) for r in license_texts()]
    grants = lambda name: [_hashes(grant.format(name)) for grant in (GRANTS[:1] if name.startswith("SPDX") else GRANTS)]
    names = [(license, _hashes(name), grants(name)) for license, name in license_names()]
    seeds = np.unique(np.concatenate([r.seeds for r in references]))
    openings = np.unique([window_hashes(name, 2)[0] if len(name) > 1 else name[0] for _, name, _ in names])
    shared = docs.sparkSession.sparkContext.broadcast((references, names, seeds, openings, word_weights(docs)))

    def compared(batch: pa.RecordBatch) -> pa.RecordBatch:
        references, names, seeds, openings, weights = shared.value
        explained, similarity = np.zeros(batch.num_rows), np.zeros(batch.num_rows)
        license = np.full(batch.num_rows, None, object)

        def offer(row: int, name: str, cosine: float, words: int) -> None:
            if cosine * words > explained[row]:
                explained[row], similarity[row], license[row] = cosine * words, cosine, name

        for texts in text_slices(batch["text"]):
            words = split_words(texts, LETTER_OR_DIGIT)
            hashes = hash_spans(LOWER[texts.data], words.starts, words.ends)
            text_of = text_of_word(words)
            begins = np.flatnonzero(_among(window_hashes(hashes, 2), openings)[1] | _among(hashes, openings)[1][: max(len(hashes) - 1, 0)])
            begins = np.union1d(begins, np.arange(max(len(hashes) - 1, 0), len(hashes)))
            parts = None
            for name, spelled, sentences in names:
                at = begins[begins + len(spelled) <= len(hashes)]
                for k, word in enumerate(spelled):
                    at = at[hashes[at + k] == word]
                at = at[text_of[at] == text_of[at + len(spelled) - 1]]
                if not len(at):
                    continue
                if parts is None:
                    parts = [_sentences(texts.data, words.starts, line_ends) for line_ends in (False, True)]
                around = [
                    np.c_[
                        np.maximum(np.searchsorted(part, part[at]), words.first[text_of[at]]),
                        np.minimum(np.searchsorted(part, part[at + len(spelled) - 1], "right"), words.first[text_of[at] + 1]),
                    ]
                    for part in parts
                ]
                for begin, end in np.unique(np.concatenate(around), axis=0):
                    cosine, common = max(_compare(hashes[begin:end], sentence, weights) for sentence in sentences)
                    if cosine >= SHORT_SIMILARITY:
                        offer(texts.first_row + text_of[begin], name, cosine, common)
            runs = window_hashes(hashes, _SEED)
            hits = np.flatnonzero(_among(runs, seeds)[1])
            hits = hits[text_of[hits] == text_of[hits + _SEED - 1]]
            for reference in references:
                place, found = _among(runs[hits], reference.seeds)
                own = hits[found]
                start = own - reference.places[place[found]]
                # Seeds of one text and stretch as long as the reference vote for its place.
                stretch = text_of[own] * (len(hashes) + 1) + (own - words.first[text_of[own]]) // len(reference.words)
                _, first, n = np.unique(stretch, return_index=True, return_counts=True)
                rows = text_of[own[first]]
                size = np.minimum(np.diff(words.first)[rows], len(reference.words))
                # A licence may lie across two stretches.
                for k in np.flatnonzero(2 * n * _SEED_SHARE >= size):
                    starts, votes = np.unique(start[first[k] : first[k] + n[k]], return_counts=True)
                    begin = starts[votes.argmax()]
                    window = hashes[max(begin, words.first[rows[k]]) : min(begin + len(reference.words), words.first[rows[k] + 1])]
                    cosine, common = _compare(window, reference.words, weights)
                    if cosine >= SIMILARITY:
                        offer(texts.first_row + rows[k], reference.license, cosine, common)
        return batch.select(kept).append_column("license", pa.array(license, pa.string())).append_column("similarity", pa.array(similarity))

    kept = [c for c in docs.columns if c not in ("text", "license", "similarity")]
    schema = docs.select(*kept).schema.add("license", StringType()).add("similarity", DoubleType())
    return docs.select(*kept, "text").mapInArrow(map_batches(compared), schema)


def inherit_licenses(files: DataFrame) -> DataFrame:
    """``files`` (with ``path`` and ``license``) with ``origin``: ``own`` for a
    notice in the file, ``folder`` for a licence taken from a folder above. Only
    distinct folders are joined with the folders above them."""
    folder = F.regexp_extract("path", r"(?s)^(.*)/", 1).alias("_folder")
    name = F.regexp_extract("path", r"(?s)([^/]*)$", 1)
    others = [c for c in files.columns if c not in ("license", "origin")]
    placed = files.select(folder, "license", F.struct(*others).alias("file"))
    notices = files.where(F.col("license").isNotNull()).select(folder, "license", name.rlike(LICENSE_FILE).alias("binding"))
    binding = F.col("binding")
    one = lambda which: F.when(F.min(F.when(which, F.col("license"))) == F.max(F.when(which, F.col("license"))), F.min(F.when(which, F.col("license"))))
    declared = (
        notices.groupBy("_folder")
        .agg(F.max(binding).alias("has_file"), one(binding).alias("by_file"), one(F.lit(True)).alias("by_all"))
        .select(F.col("_folder").alias("above"), F.when(F.col("has_file"), F.col("by_file")).otherwise(F.col("by_all")).alias("given"))
        .where(F.col("given").isNotNull())
    )
    parts = F.split("_folder", "/")
    above = placed.select("_folder").where(F.col("_folder").isNotNull()).distinct().select(
        "_folder", F.explode(F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))).alias("above")
    )
    nearest = broadcast_if_small(above.join(declared, "above").groupBy("_folder").agg(F.max_by("given", F.length("above")).alias("given")))
    origin = F.when(F.col("license").isNotNull(), "own").when(F.col("given").isNotNull(), "folder")
    return placed.join(nearest, "_folder", "left").select("file.*", F.coalesce("license", "given").alias("license"), origin.alias("origin"))


def page_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence of every web page, with its site's sections as folders. The
    notices are stored, as folders and pages both need them."""
    pages = tables.pages(spark, tables_dir)
    path = F.regexp_extract("url", r"(?s)://([^?#]*)", 1)
    notices = find_notices(pages.select("page_id", path.alias("path"), F.col("html").alias("text")))
    return inherit_licenses(store_rows(notices, "notices"))
