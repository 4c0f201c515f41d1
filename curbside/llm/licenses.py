"""Detect each file's licence from its own notices, falling back to the nearest licence file.

Text is matched against templates by sparse TF-IDF cosine similarity during the scan, so no text is
shuffled. Inheritance joins the ancestors of each distinct directory with the directories that
contain a licence file, which avoids join skew from very large repositories or directories.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lit,
    max_by,
    regexp_count,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    when,
)

from curbside.llm import tasks
from curbside.llm.frames import documents, materialize_lookup_table
from curbside.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    CONTAINED_LICENSES,
    TEMPLATES,
)
from curbside.sources.workspace import materialize

UNRECOGNISED = "NOASSERTION"

# Matches LICENSE, licence.md, COPYING.LESSER, LICENSE-APACHE and similar, but not license.py.
_LICENSE_FILE = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)(-[\w-]+(\.\d)?)?(\.(txt|md|rst|lesser))?$"
)

_WORD = re.compile(r"[^\W_]+")
_LONG_WORD = 6


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.7,
) -> DataFrame:
    """Detect the licences of each row in `files` (`doc_id`, `repo`, `path`, `text`).

    Every line, paragraph and comment block is matched against `templates`, so notices are detected
    anywhere in a file. Returns `doc_id`, `repo`, `path` and:

    - `license`: the detected identifiers, joined by AND, or null if there are none;
    - `score`: the highest cosine similarity among them;
    - `origin`: `notice` or `license_file` for the file's own text, `inherited`, or `none`;
    - `license_dir`: the directory that an inherited licence comes from.

    Ties resolve to the first template. "All rights reserved" is reported only if the file has no
    licence grant. A licence file that matches no template, including an empty file, is
    `UNRECOGNISED` and overrides those in ancestor directories. Null repositories are treated as one
    repository, and files with a null path inherit nothing. See the package docstring for handling
    of null or duplicate ids, empty inputs and extra columns.
    """
    if not 0 < threshold <= 1 or not templates:
        raise ValueError("there must be templates, and the threshold must be in (0, 1]")
    files = documents(files, col("repo").cast("string"), col("path").cast("string"))
    scan_batch = partial(_scan, TemplateIndex(templates, threshold))
    schema = tasks.schema_without_text(files, "own array<string>, best double")
    scanned_df = tasks.map_texts(files, scan_batch, schema)

    path_parts = F.filter(split("path", "/"), lambda part: ~part.isin("", "."))
    directory = regexp_replace(array_join(path_parts, "/"), r"/?[^/]*\z", "")
    is_license_file = coalesce(col("path").rlike(_LICENSE_FILE), lit(False))
    own_licenses = coalesce("own", when(is_license_file, array(lit(UNRECOGNISED))))
    columns = {
        "directory": directory,
        "is_license_file": is_license_file,
        "own": own_licenses,
    }
    scanned_df = scanned_df.withColumns(columns).withColumn(
        "place", _directory_join_key("directory")
    )
    scanned_df = materialize(scanned_df, "notices")

    has_own_license = col("own").isNotNull()
    origin = when(col("is_license_file"), "license_file").when(
        has_own_license, "notice"
    )
    origin = origin.when(col("inherited").isNotNull(), "inherited").otherwise("none")
    return scanned_df.join(
        materialize_lookup_table(_resolve_inherited_licenses(scanned_df), "inherited"),
        "place",
        "left",
    ).select(
        "doc_id",
        "repo",
        "path",
        array_join(coalesce("own", "inherited"), " AND ").alias("license"),
        when(has_own_license, col("best"))
        .otherwise(col("inherited_score"))
        .alias("score"),
        origin.alias("origin"),
        when(~has_own_license, col("license_dir")).alias("license_dir"),
    )


def _directory_join_key(directory_col: str) -> Column:
    """Build a directory's join key. Using a struct lets null repositories match each other."""
    return struct("repo", col(directory_col).alias("directory"))


def _resolve_inherited_licenses(scanned_df: DataFrame) -> DataFrame:
    """Map each `place` to the licences of the nearest enclosing directory with a licence file."""
    declared_df = scanned_df.filter("is_license_file").select(
        "place", "best", explode("own").alias("id")
    )
    licensed_dirs_df = declared_df.groupBy(col("place").alias("ancestor")).agg(
        sort_array(collect_set("id")).alias("inherited"),
        F.max("best").alias("inherited_score"),
    )
    dirs_df = (
        scanned_df.filter("directory IS NOT NULL")
        .select("repo", "directory")
        .distinct()
    )
    depths = sequence(lit(0), regexp_count("directory", lit("[^/]+")))
    ancestor = expr("substring_index(directory, '/', depth)")
    ancestors_df = dirs_df.withColumn("depth", explode(depths)).withColumn(
        "license_dir", ancestor
    )
    ancestors_df = ancestors_df.withColumn(
        "ancestor", _directory_join_key("license_dir")
    )
    candidates_df = ancestors_df.join(
        materialize_lookup_table(licensed_dirs_df, "licensed"), "ancestor"
    )
    nearest = max_by(struct("inherited", "inherited_score", "license_dir"), "depth")
    nearest_df = candidates_df.groupBy(
        _directory_join_key("directory").alias("place")
    ).agg(nearest.alias("nearest"))
    return nearest_df.select("place", "nearest.*")


class TemplateIndex:
    """An inverted index of the templates' L2-normalised TF-IDF vectors, over unigrams and bigrams.

    Document frequencies are counted across licences, so discriminative terms get the most weight.
    Every match contains `anchor_pattern`, a fast prefilter that rejects nearly all other text.
    """

    def __init__(self, templates: Sequence[tuple[str, str]], threshold: float):
        self._licenses = [license_id for license_id, _ in templates]
        self._threshold = threshold
        license_terms = {
            (license_id, term)
            for license_id, text in templates
            for term in _extract_terms(text)
        }
        n_licenses = len(set(self._licenses))
        self._idf = {
            term: 1 + math.log((1 + n_licenses) / (1 + doc_freq))
            for term, doc_freq in Counter(term for _, term in license_terms).items()
        }
        self._postings = defaultdict(list)
        anchors = set()
        for template_idx, (_, text) in enumerate(templates):
            vector = self.vector(text)
            anchors.update(self._anchors(vector))
            for term, weight in vector.items():
                self._postings[term].append((template_idx, weight))
        self.anchor_pattern = "|".join(sorted(anchors))

    def vector(self, text: str) -> dict[tuple[str, ...], float]:
        """Return the unit TF-IDF vector. Out-of-vocabulary terms, e.g. names, get the lowest IDF."""
        counts = Counter(_extract_terms(text)).items()
        weights = {
            term: (1 + math.log(count)) * self._idf.get(term, 1.0)
            for term, count in counts
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}

    def match(self, text: str) -> tuple[str, float] | None:
        """Return the best match's licence and cosine similarity, or None if below the threshold."""
        scores = [0.0] * len(self._licenses)
        for term, weight in self.vector(text).items():
            for template_idx, template_weight in self._postings.get(term, ()):
                scores[template_idx] += weight * template_weight
        scores = np.round(scores, 9)
        best_idx = scores.argmax()
        return (
            (self._licenses[best_idx], scores[best_idx])
            if scores[best_idx] >= self._threshold
            else None
        )

    def _anchors(self, vector: dict[tuple[str, ...], float]) -> Iterator[str]:
        """Yield patterns for enough template terms that any match must contain at least one.

        Long words come first, followed by the rarest bigrams, since both are uncommon in other text.
        """

        def selectivity_key(term: tuple[str, ...]) -> tuple:
            rarity = sum(self._idf[word,] * len(word) for word in term)
            return max(map(len, term)) < _LONG_WORD, -len(term), -rarity

        remaining_sq_norm = 1.0
        for term in sorted(vector, key=selectivity_key):
            if remaining_sq_norm < self._threshold**2 - 1e-6:
                return
            remaining_sq_norm -= vector[term] ** 2
            longest_word = max(term, key=len)
            yield (
                longest_word
                if len(longest_word) >= _LONG_WORD
                else "[^a-z0-9]+".join(term)
            )


def _extract_terms(text: str) -> list[tuple[str, ...]]:
    words = _WORD.findall(text.lower())
    return [*zip(words), *pairwise(words)]


def _split_paragraphs(text: str) -> Iterator[str]:
    """Split text on lines without words, so a bare comment marker also ends a paragraph."""
    runs = groupby(text.split("\n"), lambda line: bool(_WORD.search(line)))
    return ("\n".join(lines) for has_words, lines in runs if has_words)


def _matches(index: TemplateIndex, paragraph: str) -> list[tuple[str, float]]:
    """Return the paragraph's match, if any, plus all single-line matches that score higher."""
    paragraph_match = index.match(paragraph)
    line_matches = filter(
        None, map(index.match, set(paragraph.split("\n")) - {paragraph})
    )
    return (
        [paragraph_match, *(m for m in line_matches if m[1] > paragraph_match[1])]
        if paragraph_match
        else list(line_matches)
    )


def _scan(index: TemplateIndex, batch: pa.RecordBatch) -> tasks.Columns:
    def find_candidates(texts: pa.Array) -> np.ndarray:
        has_anchor = pc.match_substring_regex(
            texts, index.anchor_pattern, ignore_case=True
        )
        return np.flatnonzero(has_anchor)

    rows = find_candidates(batch["text"])
    paragraphs = [
        (row, text)
        for row in rows
        for text in _split_paragraphs(batch["text"][row].as_py())
    ]
    scores_by_row = defaultdict(dict)
    for paragraph_idx in find_candidates(
        pa.array([text for _, text in paragraphs], pa.large_string())
    ):
        row, paragraph = paragraphs[paragraph_idx]
        for license_id, score in _matches(index, paragraph):
            scores_by_row[row][license_id] = max(
                score, scores_by_row[row].get(license_id, 0)
            )

    own_licenses = [None] * len(batch)
    best_scores = [None] * len(batch)
    for row, scores in scores_by_row.items():
        grants = set(scores) - {
            ALL_RIGHTS_RESERVED,
            *map(CONTAINED_LICENSES.get, scores),
        }
        own_licenses[row] = sorted(grants or scores)
        best_scores[row] = max(map(scores.get, own_licenses[row]))
    return tasks.batch_to_columns(batch) | {"own": own_licenses, "best": best_scores}
