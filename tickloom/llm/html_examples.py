"""A small set of labelled training blocks, written by hand as templates of common page layouts.

Each line describes consecutive blocks in page order: the main-text label, container name, region and element type,
then each block's word count. If a block has links, its count is followed by ``/`` and the linked word count.
"""

from collections.abc import Sequence
from itertools import chain, combinations

from tickloom.llm import html_blocks
from tickloom.llm.html_blocks import Block

_PAGE_TEMPLATES = {
    "news story": """
        no  masthead FURNITURE OTHER 3/3 8
        no  menu     APART ITEM 1/1 1/1 2/2 1/1 1/1
        no  cookies  FURNITURE PARAGRAPH 34/2
        yes story    ARTICLE HEADING 9
        yes story    ARTICLE PARAGRAPH 48 62/3 5 1 71
        no  advert   FURNITURE OTHER 12
        yes sequel   ARTICLE HEADING 3
        yes sequel   ARTICLE PARAGRAPH 2 9/3 4 3
        no  comments APART HEADING 2
        no  comments APART PARAGRAPH 45 8 120
        no  footer   APART OTHER 11
    """,
    "blog post with a header and link lists": """
        no  top      PLAIN HEADING 2/2
        no  top      PLAIN PARAGRAPH 7 41
        yes title    ARTICLE_HEADER HEADING 6
        no  title    ARTICLE_HEADER PARAGRAPH 7/2 5
        no  date     ARTICLE_HEADER OTHER 4
        yes story    ARTICLE PARAGRAPH 90/4 12/6 9/5
        yes story    ARTICLE ITEM 4 7 2 11/2
        no  story    ARTICLE PARAGRAPH 9/8
        yes story    ARTICLE PARAGRAPH 55 1
        no  tags     ARTICLE ITEM 1/1 1/1 6/6 8/8
        no  comments MAIN HEADING 3
        no  comments MAIN PARAGRAPH 64 22 5
        no  bottom   PLAIN OTHER 18 30/1
    """,
    "short notice": """
        no  menu     APART ITEM 1/1 2/2
        no  slogan   PLAIN OTHER 9
        yes story    ARTICLE HEADING 1
        yes story    ARTICLE PARAGRAPH 4
        no  bottom   PLAIN OTHER 14
    """,
    "manual page": """
        no  sidebar  FURNITURE ITEM 1/1 2/2 3
        no  contents PLAIN ITEM 2/2 3/3 4
        no  trail    ARTICLE OTHER 5/4
        yes title    ARTICLE_HEADER HEADING 2
        yes intro    ARTICLE OTHER 26 3 6/2
        yes table    ARTICLE ITEM 1 1 2 1 16
        yes details  ARTICLE HEADING 14
        yes details  ARTICLE PARAGRAPH 300 6/1
        no  pager    ARTICLE OTHER 4/4
        no  feedback FURNITURE PARAGRAPH 6 52
        no  feedback FURNITURE HEADING 4
    """,
    "story without telling elements": """
        no  logo     PLAIN OTHER 4
        no  menu     PLAIN ITEM 1/1 1/1 2/2 1/1
        no  cookies  PLAIN PARAGRAPH 24/1
        yes story    PLAIN HEADING 8
        yes story    PLAIN PARAGRAPH 52 6 33/2 2 80/5
        no  advert   PLAIN OTHER 11
        yes story    PLAIN HEADING 3
        yes story    PLAIN PARAGRAPH 12/5 45/9 1
        no  related  PLAIN HEADING 2
        no  related  PLAIN ITEM 7/7 9/9 12/8
        no  bottom   PLAIN PARAGRAPH 6 7/5 15
    """,
    "story with unmarked comments": """
        no  menu     PLAIN OTHER 6/6
        yes title    PLAIN HEADING 6
        yes story    PLAIN PARAGRAPH 27 7
        no  advert   PLAIN OTHER 8
        yes story    PLAIN PARAGRAPH 95 40
        yes story    PLAIN ITEM 2 4 1 9/2 3
        no  story    PLAIN ITEM 5/5 7/7
        yes story    PLAIN PARAGRAPH 61/4 3 120
        no  sharing  PLAIN OTHER 4/3
        no  thread   PLAIN HEADING 2
        no  first    PLAIN PARAGRAPH 4/1 48
        no  second   PLAIN PARAGRAPH 3 9 1/1
        no  third    PLAIN PARAGRAPH 5 70
        no  bottom   PLAIN OTHER 21
    """,
    "story with a box for each paragraph": """
        no  top      PLAIN OTHER 2/2 11/6 3
        yes title    PLAIN HEADING 5
        yes first    PLAIN OTHER 66
        yes second   PLAIN OTHER 34/1
        yes third    PLAIN OTHER 90/3
        yes fourth   PLAIN OTHER 41
        no  links    PLAIN OTHER 3/3 22/18
        no  more     PLAIN HEADING 3
        no  more     PLAIN OTHER 5/5 6/6 13 5
    """,
    "page laid out as a table": """
        no  top      PLAIN OTHER 3
        no  page     PLAIN ITEM 9/9
        yes page     PLAIN HEADING 4
        yes page     PLAIN ITEM 140/2
        yes page     PLAIN PARAGRAPH 28
        yes page     PLAIN ITEM 5 8 6
        yes page     PLAIN PARAGRAPH 17 41
        no  page     PLAIN PARAGRAPH 3/3 8/6
        no  bottom   PLAIN OTHER 10/1
    """,
    "story between named boxes": """
        no  banner   FURNITURE HEADING 3
        no  banner   FURNITURE PARAGRAPH 27
        no  slogan   PLAIN PARAGRAPH 12
        no  trail    MAIN OTHER 3/3
        yes content  MAIN HEADING 7
        yes story    MAIN PARAGRAPH 21 4 58
        no  advert   FURNITURE OTHER 15 44
        yes story    MAIN HEADING 2
        yes story    MAIN PARAGRAPH 36 3 1 25/11
        no  story    MAIN ITEM 6/6 9/7
        yes story    MAIN PARAGRAPH 14 30
        no  plea     MAIN PARAGRAPH 14
        no  stamp    MAIN OTHER 3
        no  comments APART HEADING 1
        no  comments APART PARAGRAPH 31 75 6
    """,
    "report in sections": """
        no  trail    MAIN OTHER 4/3
        yes title    ARTICLE_HEADER HEADING 4
        yes first    MAIN PARAGRAPH 45 9
        yes second   MAIN HEADING 2
        yes second   MAIN PARAGRAPH 80 5 52/3
        yes third    MAIN HEADING 1
        yes third    MAIN PARAGRAPH 6 50
        no  pager    MAIN ITEM 1/1 1/1
    """,
}


def build_labelled_pages() -> list[tuple[Sequence[Block], Sequence[bool]]]:
    """Return the blocks and main-text labels of each example page.

    To vary each block's neighbours, every contiguous span of a template with most of its main text also becomes a page.
    """
    pages = []
    for template in _PAGE_TEMPLATES.values():
        lines = [line.split() for line in template.strip().splitlines()]
        box_names = [line[1] for line in lines]
        runs = [
            _run(label, box_names.index(box_name), *rest)
            for label, box_name, *rest in lines
        ]
        spans = [
            list(chain(*runs[start:end]))
            for start, end in combinations(range(len(runs) + 1), 2)
        ]
        main_words = [
            sum(block.words * is_main for block, is_main in span) for span in spans
        ]
        pages += [
            tuple(zip(*span))
            for span, words in zip(spans, main_words)
            if 3 * words > 2 * max(main_words)
        ]
    return pages


def _run(
    label: str, box_id: int, region: str, kind: str, *sizes: str
) -> list[tuple[Block, bool]]:
    context = getattr(html_blocks, region), getattr(html_blocks, kind), box_id
    counts = (size.partition("/") for size in sizes)
    return [
        (Block(*context, int(words), int(linked_words or 0)), label == "yes")
        for words, _, linked_words in counts
    ]
