"""Select a page's main content using its markup and the lines it shares with other pages."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Sequence
from itertools import groupby

from millwatch.llm.html_lines import ARTICLE, Line

# Placeholder for lines excluded based on the markup.
GAP = Line("")

# Minimum length for a non-prose block to count as body text.
_SENTENCE_CHARS = 40


def select_content_lines(lines: Sequence[Line]) -> list[Line]:
    """Return the candidate article lines, replacing each run of other lines with one `GAP`.

    Candidates come from the declared article, falling back to the declared main section and then to
    all non-boilerplate lines. If several kinds of article are declared, the one with the headline
    is used.
    """
    by_wrapper = defaultdict(list, {0: []})
    for line in lines:
        if not line.is_link:
            by_wrapper[line.wrapper].append(line)
    wrapper, text_lines = max(
        by_wrapper.items(), key=lambda group: _score_wrapper(*group)
    )
    zone = max((line.zone for line in text_lines), default=GAP.zone)
    container = None
    if zone == ARTICLE:
        article_lines = [line for line in text_lines if line.zone == ARTICLE]
        container, _ = _find_largest_container(
            [line for line in article_lines if line.is_headline] or article_lines
        )

    def is_content(line: Line) -> bool:
        return (line.wrapper, line.zone) == (wrapper, zone) and container in (
            None,
            line.box,
        )

    return [
        line
        for keep, run in groupby(lines, is_content)
        for line in (run if keep else [GAP])
    ]


def select_main_lines(
    content: Sequence[Line],
    shared_indices: Collection[int] = (),
    template_indices: Collection[int] = (),
) -> list[Line]:
    """Return the article lines from the output of `select_content_lines`.

    ``shared_indices`` identifies lines shared with the partner page, and ``template_indices`` those
    in the host's template. Template lines are always dropped. In a declared article, shared lines
    are dropped unless they are prose not flagged as suspected boilerplate. Runs of suspected
    boilerplate that are mostly links are also dropped.

    Without a declared article, all shared lines are dropped. The article is then the container that
    directly holds the most text, plus its parent and child containers, extended in both directions
    to the nearest link or dropped line. This also removes comments and teasers, which differ
    between pages but appear under a shared heading.
    """
    shared_indices, template_indices = set(shared_indices), set(template_indices)
    remaining = {
        i: line
        for i, line in enumerate(content)
        if line.text and i not in template_indices
    }
    if any(line.zone == ARTICLE for line in content):
        main_lines = []
        for is_suspect, indices in groupby(
            remaining, lambda i: remaining[i].is_suspect
        ):
            run = {i: remaining[i] for i in indices}
            if not (is_suspect and _is_link_dense(run.values())):
                selected_indices = (
                    i
                    for i in run
                    if i not in shared_indices or run[i].is_prose and not is_suspect
                )
                main_lines += map(run.get, selected_indices)
        return main_lines

    remaining = {i: line for i, line in remaining.items() if i not in shared_indices}
    text_lines = {
        i: line for i, line in remaining.items() if line.tag == "h1" or not line.is_link
    }
    if not text_lines:
        return []
    container, parent = _find_largest_container(text_lines.values())
    core_indices = [
        i
        for i, line in text_lines.items()
        if line.box in (container, parent) or line.outer_box == container
    ]
    first, last = core_indices[0], core_indices[-1]
    while first - 1 in text_lines:
        first -= 1
    while last + 1 in text_lines:
        last += 1
    return [
        line for i, line in remaining.items() if first <= i <= last or line.tag == "h1"
    ]


def depends_on_partner(content: Sequence[Line]) -> bool:
    """Return whether any line would be dropped if it were shared with the partner page."""
    lines = (line for line in content if line.text)
    return any(
        line.zone != ARTICLE or line.is_suspect or not line.is_prose for line in lines
    )


def _score_wrapper(wrapper: int, lines: Sequence[Line]) -> tuple[int, float]:
    """Score the lines in an apparent boilerplate wrapper (0 for none) as the page's main content.

    Any wrapper qualifies if it has both a declared article and a headline. With only one of the
    two, a wrapper that only resembles boilerplate qualifies if it has far more text than the
    unwrapped lines.
    """
    has_article = any(line.zone == ARTICLE for line in lines)
    has_headline = any(line.is_headline for line in lines)
    weighted_chars = sum(
        len(line.text)
        * (1 if line.is_prose or len(line.text) >= _SENTENCE_CHARS else 0.1)
        for line in lines
        if not line.is_headline
    )
    if has_article and has_headline:
        return (2 if wrapper else 3), weighted_chars
    if not wrapper:
        return int(has_article), 2 * weighted_chars
    return (
        0 if (has_article or has_headline) and not lines[0].is_aside else -1
    ), weighted_chars


def _is_link_dense(lines: Collection[Line]) -> bool:
    link_chars = sum(len(line.text) for line in lines if line.is_link)
    return 2 * link_chars > sum(len(line.text) for line in lines)


def _find_largest_container(lines: Iterable[Line]) -> tuple[int, int]:
    char_counts = Counter()
    for line in lines:
        char_counts[line.box, line.outer_box] += len(line.text)
    return max(char_counts, key=char_counts.get)
