"""Extract the main text of web pages, detecting boilerplate with a suffix array per host.

The words of a host's pages are concatenated, and a suffix array finds long passages that repeat
across distinct pages. Blocks covered by these passages are removed, and unique text is kept.
A large host's distinct pages are hash-partitioned into slices. Slices only generate candidates,
which are then counted by hash across the whole host, so results do not depend on the partitioning.

Repetition alone would miss an advert that appears on one page and would remove an article that was
published twice. Elements marked up as boilerplate are therefore dropped first, and text marked up
as an article is removed only if it repeats across most of the site.
"""

from dataclasses import dataclass
from functools import partial
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    every,
    greatest,
    lit,
    octet_length,
    pmod,
    posexplode,
    xxhash64,
)

from tradeassay.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    apply_arrow_udf,
    sanitised_text,
)
from tradeassay.llm.html_blocks import TextBlock, extract_candidate_blocks
from tradeassay.llm.suffix_array import ngram_document_frequencies
from tradeassay.llm.urls import host
from tradeassay.llm.words import BY_WHITE_SPACE, hash_ngrams, split_words
from tradeassay.scaling.skew import attach, join_sparse_lookup
from tradeassay.scaling.staging import Staged, materialize, written

# Pages are keyed by host and HTML hash, so exact duplicates count as one page.
_PAGE_KEY = ["host", "page"]
_PASSAGE_KEY = ["host", "passage"]


@dataclass(frozen=True)
class BoilerplateConfig:
    """Boilerplate detection settings.

    A passage has at least ``min_words`` words. It is site-wide if it occurs on ``site_share`` of
    its host's distinct pages; in a marked article, it must also occur on ``min_article_pages``
    pages. If ``use_markup`` is false, only repetition is used. Each suffix array covers about
    ``slice_pages`` distinct pages, or fewer if their HTML exceeds ``slice_bytes``.
    """

    min_words: int = 6
    site_share: float = 0.75
    min_article_pages: int = 6
    use_markup: bool = True
    slice_pages: int = 200
    slice_bytes: int = 2**23


def extract_main_text(
    pages: DataFrame, settings: BoilerplateConfig = BoilerplateConfig()
) -> DataFrame:
    """Extract the article ``text`` for each row of ``pages`` (page_id, url, html).

    HTML entities are decoded, whitespace is collapsed, and blocks are joined with spaces in page
    order. ``n_repeated_words`` counts the words removed because they repeat across the host.

    Null or empty HTML yields empty text. Only markup is used if a page has no host or is its host's
    only page. Duplicate pages count as one, so they all keep their text. Every row is returned
    regardless of its id, empty input yields empty output, and other columns are ignored.
    """
    hostname = host(col("url"))
    keyed_pages = pages.select(
        "page_id",
        "url",
        "html",
        (hostname != "").alias("has_host"),
        xxhash64(hostname).alias("host"),
        xxhash64("html").alias("page"),
    )
    repeats = _find_repeated_passages(keyed_pages.filter("has_host"), settings)
    inputs = sanitised_text("html"), col("repeats"), col("host_pages")
    text_struct = apply_arrow_udf(
        partial(_remove_boilerplate, settings),
        "text string, n_repeated_words long",
        *inputs
    )
    extracted = text_struct.added_to(
        join_sparse_lookup(keyed_pages, repeats, _PAGE_KEY)
    )
    return extracted.select("page_id", "url", *text_struct.names)


def _find_repeated_passages(pages: DataFrame, settings: BoilerplateConfig) -> DataFrame:
    """Return ``repeats`` (position, pages) and ``host_pages`` for pages that may lose text."""
    html_bytes = coalesce(octet_length("html"), lit(0))
    slice_fraction = greatest(
        html_bytes / settings.slice_bytes, lit(1 / settings.slice_pages)
    )
    page_stats = written(
        pages.groupBy(*_PAGE_KEY).agg(
            count("*").alias("copies"), F.max(slice_fraction).alias("load")
        )
    )
    host_stats = written(
        page_stats.groupBy("host")
        .agg(count("*").alias("host_pages"), ceil(F.sum("load")).alias("slices"))
        .filter("host_pages > 1")
    )
    distinct_pages = _deduplicate_pages(
        pages, page_stats.filter("copies > 1").drop("load")
    )
    passages = _find_passage_occurrences(
        distinct_pages,
        host_stats.filter("slices > 1").select("host", "slices"),
        settings,
    )
    page_count = col("pages")
    site_threshold = settings.site_share * col("host_pages")
    article_threshold = greatest(site_threshold, lit(settings.min_article_pages))
    passage_counts = written(
        passages.groupBy(*_PASSAGE_KEY)
        .agg(
            count_distinct("page").alias("pages"),
            every("is_marked").alias("only_marked"),
        )
        .filter(page_count > 1)
        .join(host_stats.drop("slices"), "host")
        # Passages found only in marked articles must be site-wide to be removed.
        .filter(~col("only_marked") | (page_count >= article_threshold))
    )
    return (
        passages.join(passage_counts, _PASSAGE_KEY)
        .groupBy(*_PAGE_KEY, "host_pages")
        .agg(collect_set(array("position", "pages")).alias("repeats"))
    )


def _deduplicate_pages(pages: DataFrame, duplicate_counts: DataFrame) -> DataFrame:
    """Return one row of HTML per page key, shuffling only the pages that have duplicates."""
    joined = join_sparse_lookup(
        pages.select(*_PAGE_KEY, "html"), duplicate_counts, _PAGE_KEY
    )
    unique, duplicates = (
        joined.filter(condition)
        for condition in ("copies IS NULL", "copies IS NOT NULL")
    )
    return unique.unionByName(duplicates.dropDuplicates(_PAGE_KEY)).drop("copies")


def _find_passage_occurrences(
    pages: DataFrame, large_hosts: DataFrame, settings: BoilerplateConfig
) -> DataFrame:
    """Return the page and position of every occurrence of a candidate boilerplate passage."""
    candidate_texts = apply_arrow_udf(
        partial(_extract_candidate_texts, settings),
        "stream string, is_marked boolean",
        sanitised_text("html"),
    )
    occurrences = written(
        attach(candidate_texts.added_to(pages).drop("html"), large_hosts, ["host"])
        .fillna({"slices": 1})
        .withColumn("slice", pmod("page", "slices"))
        .groupBy("host", "slice")
        .applyInArrow(
            lambda group: _find_candidate_passages(group, settings),
            "host long, is_sliced boolean, page long, is_marked boolean, position long, "
            "passage long",
        )
    )
    # A slice cannot see candidates from other slices, so its marked articles need a second pass.
    complete_occurrences = occurrences.filter("NOT (is_sliced AND is_marked)").drop(
        "is_sliced"
    )
    candidates = occurrences.filter("is_sliced").select(
        *_PASSAGE_KEY, lit(True).alias("is_nominee")
    )
    candidates = materialize(candidates.distinct(), keep=written)
    if not candidates.rows:
        return complete_occurrences
    return complete_occurrences.unionByName(
        written(_find_article_occurrences(pages, candidates, settings))
    )


def _find_article_occurrences(
    pages: DataFrame, candidates: Staged, settings: BoilerplateConfig
) -> DataFrame:
    """Locate candidate passages in marked articles, reparsing only hosts that have candidates."""
    hosts = candidates.frame.select("host").distinct()
    passage_hashes = apply_arrow_udf(
        partial(_hash_article_passages, settings),
        "passages array<long>, is_marked boolean",
        sanitised_text("html"),
    )
    passages = passage_hashes.added_to(attach(pages, hosts, ["host"], "inner")).select(
        *_PAGE_KEY, "is_marked", posexplode("passages").alias("position", "passage")
    )
    return (
        join_sparse_lookup(passages, candidates, _PASSAGE_KEY)
        .filter("is_nominee")
        .drop("is_nominee")
    )


def _extract_candidate_texts(
    settings: BoilerplateConfig, pages: pa.Array
) -> tuple[list[str], list[bool]]:
    parsed = [
        extract_candidate_blocks(page, settings.use_markup)
        for page in pages.to_pylist()
    ]
    texts = [" ".join(block.text for block in blocks) for blocks, _ in parsed]
    return texts, [is_marked for _, is_marked in parsed]


def _hash_article_passages(
    settings: BoilerplateConfig, pages: pa.Array
) -> tuple[pa.Array, list[bool]]:
    """Hash the passage at each position of a marked article; other pages get an empty list."""
    texts, is_marked = _extract_candidate_texts(settings, pages)
    articles = [text if marked else "" for text, marked in zip(texts, is_marked)]
    words = split_words(pa.array(articles), BY_WHITE_SPACE)
    starts = words.run_starts(settings.min_words)
    hashes = hash_ngrams(words.hashes, settings.min_words)[starts].view(np.int64)
    return to_list_array(np.searchsorted(starts, words.bounds), hashes), is_marked


def _find_candidate_passages(pages: pa.Table, settings: BoilerplateConfig) -> pa.Table:
    """Locate passages that repeat within this slice or may repeat in another slice."""
    host_hash = pages["host"][0].as_py()
    is_sliced = pages["slices"][0].as_py() > 1
    page_hashes = pages["page"].to_numpy()
    is_marked = pages["is_marked"].to_numpy()
    words = split_words(pages["stream"].combine_chunks(), BY_WHITE_SPACE)
    doc_frequencies = ngram_document_frequencies(
        words.hashes, words.bounds, settings.min_words
    )

    site_threshold = settings.site_share * len(page_hashes)
    if is_sliced:
        # Slices are disjoint, so a site-wide passage reaches site_share in at least one slice.
        min_frequency = np.repeat(
            np.maximum(is_marked * int(site_threshold), 1), words.counts
        )
    else:
        min_frequency = (
            max(site_threshold, settings.min_article_pages, 2) if is_marked.all() else 2
        )
    starts = np.flatnonzero(doc_frequencies >= min_frequency)
    page_indices = words.owners(starts)
    return pa.table(
        {
            "host": np.full(len(starts), host_hash),
            "is_sliced": np.full(len(starts), is_sliced),
            "page": page_hashes[page_indices],
            "is_marked": is_marked[page_indices],
            "position": starts - words.bounds[page_indices],
            "passage": hash_ngrams(words.hashes, settings.min_words)[starts].view(
                np.int64
            ),
        }
    )


def _remove_boilerplate(
    settings: BoilerplateConfig,
    pages: pa.Array,
    repeats: pa.Array,
    host_pages: pa.Array,
) -> tuple[list[str], list[int]]:
    texts, removed_word_counts = [], []
    for page, page_repeats, host_page_count in zip(
        pages.to_pylist(), repeats.to_pylist(), host_pages.to_pylist()
    ):
        blocks, is_marked = extract_candidate_blocks(page, settings.use_markup)
        word_counts = np.array(
            [block.text.count(" ") + 1 for block in blocks], np.int64
        )
        is_boilerplate = np.zeros(len(blocks), bool)
        if page_repeats:
            page_counts = _block_page_counts(
                word_counts, np.array(page_repeats), settings.min_words
            )
            is_boilerplate = (page_counts > page_counts.min()) & (
                page_counts >= settings.site_share * host_page_count
            )
            if is_marked:
                is_boilerplate &= page_counts >= settings.min_article_pages
                # A mostly repeated article is a near-duplicate rather than a template, so keep it.
                is_boilerplate &= (
                    2 * word_counts[is_boilerplate].sum() < word_counts.sum()
                )
            else:
                is_boilerplate |= _flag_boilerplate_blocks(
                    blocks, word_counts, page_counts
                )
        texts.append(
            " ".join(block.text for block in compress(blocks, ~is_boilerplate))
        )
        removed_word_counts.append(word_counts[is_boilerplate].sum())
    return texts, removed_word_counts


def _block_page_counts(
    word_counts: np.ndarray, repeats: np.ndarray, min_words: int
) -> np.ndarray:
    """Return each block's page count, taken as the lower median of its words' page counts."""
    positions, page_counts = repeats.T
    word_page_counts = np.ones(word_counts.sum(), np.int64)
    for offset in range(min_words):
        np.maximum.at(word_page_counts, positions + offset, page_counts)
    counts_by_block = (
        np.sort(word_page_counts[start:end])
        for start, end in pairwise(lengths_to_offsets(word_counts))
    )
    return np.array([counts[(len(counts) - 1) // 2] for counts in counts_by_block])


def _flag_boilerplate_blocks(
    blocks: list[TextBlock], word_counts: np.ndarray, page_counts: np.ndarray
) -> np.ndarray:
    """Flag repeated blocks as boilerplate, treating siblings of unique blocks as quotations.

    An article published twice has no unique blocks. In that case, its content is taken to be the
    least repeated blocks that share a parent with the longest of them.
    """
    is_least_repeated = page_counts == page_counts.min()
    content_groups = {block.kin for block in compress(blocks, is_least_repeated)}
    if page_counts.min() > 1:
        parent_start, _ = blocks[np.argmax(word_counts * is_least_repeated)].kin
        content_groups = {group for group in content_groups if group[0] == parent_start}
    return np.array([block.kin not in content_groups for block in blocks])
