"""Main text extraction from web pages, based on the line-block distribution of text.

With the markup stripped, an article is a dense run of long lines, while menus and other boilerplate
leave short lines and gaps. Line lengths are summed over a sliding window. The main text consists of
the regions where that sum reaches a threshold, each ending where the sum next drops to zero.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworth.llm.batches import map_texts
from tallyworth.llm.html_lines import Line, extract_lines


@dataclass(frozen=True)
class LineBlockConfig:
    """Configuration for line-block text extraction.

    `window` is the number of lines per block, and `surge` is the content threshold as a fraction of
    the longest block's length. The threshold is relative so that a one-sentence article is still
    detected. If the page marks up an article, or failing that a main section, only blocks that end
    inside it are eligible.
    """

    window: int = 3
    surge: float = 0.4

    def __post_init__(self) -> None:
        if self.window < 1 or not 0 < self.surge <= 1:
            raise ValueError(
                "The window needs a line, and the surge must be a share above 0."
            )

    def main_text(self, page: str) -> str:
        """Return the lines of all content regions, joined by newlines."""
        lines = extract_lines(page, gap=self.window)
        content_lines = (
            line.text
            for start, stop in self.stretches(lines)
            for line in lines[start:stop]
        )
        return "\n".join(content_lines)

    def distribution(self, lines: Sequence[Line]) -> list[int]:
        """Return the text length of the block ending at each line, plus trailing partial blocks."""
        padding = [0] * (self.window - 1)
        prefix_sums = [
            0,
            *accumulate([*padding, *(line.length for line in lines), *padding]),
        ]
        return [
            end_sum - start_sum
            for start_sum, end_sum in zip(prefix_sums, prefix_sums[self.window :])
        ]

    def stretches(self, lines: Sequence[Line]) -> Iterator[tuple[int, int]]:
        """Yield the line range of each run of non-empty blocks that reaches the threshold.

        Each range starts at the beginning of its run so that the title is included.
        """
        block_lengths = self.distribution(lines)
        max_priority = max((line.claim for line in lines if line.length), default=None)
        eligible = {
            i
            for i, line in enumerate(lines)
            if line.length and line.claim == max_priority
        }
        threshold = self.surge * max((block_lengths[i] for i in eligible), default=0)
        for has_text, run in groupby(
            range(len(block_lengths)), key=lambda i: block_lengths[i] > 0
        ):
            region = list(run)
            if has_text and any(
                block_lengths[i] >= threshold and i in eligible for i in region
            ):
                region_end = region[-1] + 1
                yield region[0], region_end - (self.window - 1)


def extract_main_text(
    pages_df: DataFrame,
    html_col: str = "html",
    config: LineBlockConfig = LineBlockConfig(),
) -> DataFrame:
    """Add `text`, each page's main text with one HTML block per line, and its length `n_chars`.

    Character references are decoded and whitespace within a block is collapsed to a single space. A
    page that is null or has no main text yields an empty string. Each row is processed whole and
    independently, in linear time and without a shuffle, so duplicate rows are preserved. Existing
    `text` and `n_chars` columns are overwritten.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [config.main_text(page) for page in batch.to_pylist()], pa.string()
        )

    extracted_df = pages_df.withColumn(
        "text", map_texts(html_col, extract_batch, pa.string())
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))
