"""Extract the main text of web pages by labelling their leaf blocks with a linear-chain CRF.

Sequence labelling takes neighbouring blocks into account, so it can keep a short or link-heavy
paragraph surrounded by content and drop a long notice surrounded by menus.
"""

from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, shiftrightunsigned, xxhash64

from playweave.llm.batches import add_computed_columns
from playweave.llm.chain_crf import ChainCrf
from playweave.llm.corpus import text_or_empty
from playweave.llm.html_blocks import Page, parse_page
from playweave.llm.html_features import build_ancestor_contexts, extract_block_features


def extract_main_text(pages: DataFrame, model: ChainCrf) -> DataFrame:
    """Add the main `text` extracted from each row's full `html`, and its length as `n_chars`.

    Blocks are joined with newlines in page order. Within a block, character references are decoded
    and each run of whitespace or `<br>` collapses to one space. The text is empty if the page is
    null or has no main content block. Unclosed and stray tags are tolerated at any depth.
    """

    def extract_page_text(html: str | None) -> str:
        page = parse_page(html)
        labels = model.decode(extract_block_features(page))
        return "\n".join(
            block.text for block, is_main in zip(page.blocks, labels) if is_main
        )

    def extract_batch(htmls: pa.Array) -> dict[str, pa.Array]:
        return {
            "text": pa.array(map(extract_page_text, htmls.to_pylist()), pa.string())
        }

    extracted = add_computed_columns(
        pages, text_or_empty("html"), "text STRING", extract_batch
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def fit_extractor(
    labelled: DataFrame, max_pages: int = 2000, max_page_bytes: int = 1 << 17
) -> ChainCrf:
    """Train the CRF on a bounded sample of `html` and `main_text` (one content block per line).

    Rows with a null in either column are skipped. A model trained on no examples extracts nothing.
    """
    examples = labelled.select("html", "main_text").dropna()
    feature_sequences, labels = [], []
    for html, main_text in sample_pages(examples, max_pages, max_page_bytes).collect():
        page = parse_page(html)
        feature_sequences.append(extract_block_features(page))
        labels.append(_align_block_labels(page, main_text))
    return ChainCrf.fit(feature_sequences, labels)


def sample_pages(
    pages: DataFrame, max_pages: int, max_page_bytes: int = 1 << 17
) -> DataFrame:
    """Sample up to `max_pages` rows by hash of `html`, skipping pages over `max_page_bytes`."""
    sample_key = shiftrightunsigned(xxhash64("html"), 1) / 2.0**63
    # Pre-filter so that each partition does not send `max_pages` rows to the global limit.
    is_candidate = sample_key < 2 * max_pages / max(1, pages.count())
    eligible_pages = pages.filter(
        is_candidate & (octet_length("html") <= max_page_bytes)
    )
    return eligible_pages.orderBy(sample_key).limit(max_pages)


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Add `main_text` derived from markup, as weak labels when manual labels are unavailable.

    It contains the blocks inside `<article>` that are a headline or are not marked as boilerplate,
    and is null if the page has no such blocks.
    """

    def extract_article_text(html: str | None) -> str | None:
        page = parse_page(html)
        ancestry = build_ancestor_contexts(page)
        blocks = [
            block for block in page.blocks if "article" in ancestry[block.element].tags
        ]
        content = [
            b
            for b in blocks
            if b.element.tag == "h1" or not ancestry[b.element].in_furniture
        ]
        return "\n".join(block.text for block in content) or None

    def label_batch(htmls: pa.Array) -> dict[str, pa.Array]:
        return {
            "main_text": pa.array(
                map(extract_article_text, htmls.to_pylist()), pa.string()
            )
        }

    return add_computed_columns(
        pages, text_or_empty("html"), "main_text STRING", label_batch
    )


def _align_block_labels(page: Page, main_text: str) -> list[bool]:
    """Label each block by whether it matches a line of `main_text`.

    Sequence alignment distinguishes a content line from the same text repeated in a menu.
    """
    lines = [" ".join(line.split()) for line in main_text.split("\n")]
    matcher = SequenceMatcher(
        None, [block.text for block in page.blocks], lines, autojunk=False
    )
    labels = [False] * len(page.blocks)
    for start, _, length in matcher.get_matching_blocks():
        labels[start : start + length] = [True] * length
    return labels
