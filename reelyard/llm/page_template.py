"""Infer a host's page template from token equivalence classes and use it to extract each page's article."""

from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

from reelyard.llm.page_outline import HEADING_TAGS, CONTENT_TAGS, Block, Outline

# Text is static only if it appears on at least this share of its element's pages and is not a duplicated article.
TEMPLATE_TEXT_SHARE = 0.9
# A slot is stale (e.g. a menu or advert) if its share of variable text is below this fraction of the top slot's.
STALE_RATIO = 0.25
# Score multiplier for slots inside an <article> or in the headline's region.
ARTICLE_BONUS = 4

# Headings and table cells can legitimately repeat across pages, so only these elements can be stale.
_CONTAINER_TAGS = frozenset(["div", "ol", "p", "section", "ul"])


class TemplateToken(NamedTuple):
    """A token in the equivalence class with occurrence vector `vector`. Only text tokens have `chars` and `weight`.

    For an element, `held_chars` counts the characters directly inside it across all pages; `held_weight` excludes
    links and counts each distinct text once. `headlines` is the number of pages where a text is the headline.
    """

    token: int
    parent: int
    vector: int
    pages: int
    chars: int
    weight: int
    held_chars: int
    held_weight: int
    headlines: int = 0


class Template(NamedTuple):
    """A host's template, by token: mean variable text per page directly in each element, stale elements, static text.

    `fallback` is used when this template extracts nothing. It treats ambiguous classes as duplicated articles.
    """

    new_text: dict[int, float]
    stale: set[int]
    wording: set[int]
    fallback: "Template | None" = None


NO_TEMPLATE = Template({}, set(), set())


def build_template(members: list[TemplateToken]) -> Template:
    """Build one host's template, dropping every class that has a token with an ancestor outside the valid classes.

    A class whose headline is replaced by another on other pages is a duplicated article, regardless of its page count.
    """
    reachable = _reachable_members(members)
    while len(reachable) < len(members):
        invalid_classes = {
            member.vector for member in set(members).difference(reachable)
        }
        members = [member for member in members if member.vector not in invalid_classes]
        reachable = _reachable_members(members)
    if not reachable:
        return NO_TEMPLATE

    page_counts = {member.token: member.pages for member in reachable}
    texts = [member for member in reachable if member.chars]
    variable_texts = [text for text in texts if text.pages < page_counts[text.parent]]
    duplicated = {text.vector for text in variable_texts if text.headlines}
    ambiguous = {
        text.vector
        for text in variable_texts
        if text.pages >= TEMPLATE_TEXT_SHARE * page_counts[text.parent]
    }
    ambiguous |= {
        text.vector
        for text in texts
        if text.headlines and text.pages < reachable[0].pages
    }
    fallback = (
        _weigh_slots(reachable, duplicated | ambiguous)
        if ambiguous - duplicated
        else None
    )
    return _weigh_slots(reachable, duplicated)._replace(fallback=fallback)


def _weigh_slots(members: list[TemplateToken], duplicated: set[int]) -> Template:
    """Compute a template's slot weights. Text in the `duplicated` classes is never static and counts as one page."""
    page_counts = {member.token: member.pages for member in members}
    texts = [member for member in members if member.chars]
    varying = duplicated | {
        text.vector
        for text in texts
        if text.pages < TEMPLATE_TEXT_SHARE * page_counts[text.parent]
    }
    static_texts = [text for text in texts if text.vector not in varying]
    weights = Counter(
        {member.token: member.held_weight for member in members if not member.chars}
    )
    for text in static_texts:
        weights[text.parent] -= text.weight

    total_weights = weights.copy()
    total_chars = Counter({member.token: member.held_chars for member in members})
    duplicated_texts = [text for text in texts if text.vector in duplicated]
    for text in duplicated_texts:
        total_chars[text.parent] -= text.chars - text.chars // text.pages
    for parent, _, count in {
        (text.parent, text.vector, text.pages) for text in duplicated_texts
    }:
        page_counts[parent] = max(page_counts[parent] - count + 1, 1)
    top_slot = max(sorted(weights), key=weights.get)
    baseline = weights[top_slot] / max(
        total_chars[top_slot]
        - sum(t.chars for t in static_texts if t.parent == top_slot),
        1,
    )
    for member in reversed(members[1:]):
        total_weights[member.parent] += total_weights[member.token]
        total_chars[member.parent] += total_chars[member.token]
    return Template(
        new_text={
            token: weight / page_counts[token] for token, weight in weights.items()
        },
        stale={
            slot
            for slot in weights
            if total_weights[slot]
            < STALE_RATIO * min(baseline * total_chars[slot], weights[top_slot])
        },
        wording={text.token for text in static_texts},
    )


def article_blocks(page: Outline, template: Template) -> list[Block]:
    """Return the headline and the blocks of the highest-scoring slot, in page order."""
    blocks = _slot_blocks(page, template)
    return (
        _slot_blocks(page, template.fallback)
        if template.fallback and not blocks
        else blocks
    )


def find_page_headline(page: Outline) -> Block | None:
    """Find the headline without a template. An h1 inside <article> or <main> is eligible even within a header."""
    elements = page.elements
    boilerplate = _boilerplate_mask(page)
    in_article = _propagate_to_descendants(
        page, [element.name in ("article", "main") for element in elements]
    )
    eligible = [
        not excluded or inside and el.name == "h1"
        for el, excluded, inside in zip(elements, boilerplate, in_article)
    ]
    return _select_headline(
        page, [block for block in page.blocks if eligible[block.element]]
    )


def _slot_blocks(page: Outline, template: Template) -> list[Block]:
    elements = page.elements
    boilerplate = _boilerplate_mask(page)
    if not any(
        template.new_text.get(el.token)
        for el, excluded in zip(elements, boilerplate)
        if not excluded
    ):
        # No text varies, so the host's pages are duplicates and no template can be inferred from them.
        template = NO_TEMPLATE
    stale = _stale_container_mask(page, template)
    variable_blocks = [
        block
        for block in page.blocks
        if block.token not in template.wording and not stale[block.element]
    ]
    blocks = [block for block in variable_blocks if not boilerplate[block.element]]
    if not blocks:
        return []

    headline = _select_headline(page, blocks)
    candidates = [
        index
        for index in range(len(elements))
        if not stale[index] and not boilerplate[index]
    ]
    root = _find_article_root(page, template, candidates, blocks, headline)
    # A header inside <article> or <main> is boilerplate, but its headline is not.
    keep_headline = elements[root].name in ("article", "main")
    return [
        block
        for block in variable_blocks
        if block is headline
        or root <= block.element < elements[root].end
        and (
            not boilerplate[block.element]
            or keep_headline
            and elements[block.element].name == "h1"
        )
    ]


def _reachable_members(members: list[TemplateToken]) -> list[TemplateToken]:
    """Return the members whose ancestors are all members too, in breadth-first order."""
    children, reachable = {}, []
    for member in members:
        (
            reachable
            if member.token == member.parent
            else children.setdefault(member.parent, [])
        ).append(member)
    for member in reachable:
        reachable += children.get(member.token, [])
    return reachable


def _propagate_to_descendants(page: Outline, mask: list[bool]) -> list[bool]:
    for index, element in enumerate(page.elements):
        mask[index] |= mask[element.parent]
    return mask


def _subtree_totals(page: Outline, values: Iterable[tuple[int, int]]) -> list[int]:
    """Sum (element index, value) pairs over each element's subtree, including the element itself."""
    totals = [0] * len(page.elements)
    for index, value in values:
        totals[index] += value
    for index in range(len(totals) - 1, 0, -1):
        totals[page.elements[index].parent] += totals[index]
    return totals


def _stale_container_mask(page: Outline, template: Template) -> list[bool]:
    """Flag elements inside a stale slot or a link-heavy container other than a paragraph."""
    weights = _subtree_totals(
        page, ((block.element, block.weight) for block in page.blocks)
    )
    char_counts = _subtree_totals(
        page, ((block.element, len(block.text)) for block in page.blocks)
    )
    mask = [
        element.name in _CONTAINER_TAGS
        and (
            element.token in template.stale
            or element.name != "p"
            and weight < STALE_RATIO * min(size, weights[0])
        )
        for element, weight, size in zip(page.elements, weights, char_counts)
    ]
    return _propagate_to_descendants(page, mask)


def _boilerplate_mask(page: Outline) -> list[bool]:
    """Flag elements inside boilerplate. Non-header containers with an h1 or <main> and most of the text are exempt."""
    elements = page.elements
    body_blocks = (
        block for block in page.blocks if elements[block.element].name != "h1"
    )
    weights = _subtree_totals(
        page, ((block.element, block.weight) for block in body_blocks)
    )
    headline_counts = _subtree_totals(
        page,
        ((index, 1) for index, el in enumerate(elements) if el.name in ("h1", "main")),
    )
    mask = [
        element.is_furniture
        and not (has_headline and 2 * weight > weights[0] and element.name != "header")
        for element, has_headline, weight in zip(elements, headline_counts, weights)
    ]
    return _propagate_to_descendants(page, mask)


def _select_headline(page: Outline, blocks: list[Block]) -> Block | None:
    """Return the longest heading that is a prefix or suffix of the page title, falling back to the first h1."""
    title = next(
        (
            block.text
            for block in page.blocks
            if page.elements[block.element].name == "title"
        ),
        "",
    )
    headings = [
        block for block in blocks if page.elements[block.element].name in HEADING_TAGS
    ]
    first_h1 = next(
        (block for block in headings if page.elements[block.element].name == "h1"), None
    )
    title_matches = (
        block
        for block in headings
        if title.startswith(block.text) or title.endswith(block.text)
    )
    return max(title_matches, key=lambda block: len(block.text), default=first_h1)


def _find_article_root(
    page: Outline,
    template: Template,
    candidates: list[int],
    blocks: list[Block],
    headline: Block | None,
) -> int:
    """Return the index of the element that contains the article.

    Prose elements add to their enclosing region's score, as do repeated single-block containers acting as paragraphs.
    """
    elements = page.elements
    sibling_counts = Counter(
        (element.parent, element.token) for element in page.elements
    )
    is_repeated = [
        sibling_counts[element.parent, element.token] > 1 for element in elements
    ]
    block_counts = _subtree_totals(page, ((block.element, 1) for block in blocks))
    regions = [0]
    articles = [0]
    for index, element in enumerate(elements[1:], start=1):
        is_prose = (
            element.name in CONTENT_TAGS
            or is_repeated[index]
            and block_counts[index] == 1
        )
        regions.append(regions[element.parent] if is_prose else index)
        articles.append(
            articles[element.parent] or (index if element.name == "article" else 0)
        )

    # Distribute each slot's template weight across its blocks. A slot still counts if it is empty on this page.
    slot_weights, scores = Counter(), Counter()
    for block in blocks:
        slot_weights[elements[block.element].token] += block.weight + 1
    for block in blocks:
        token = elements[block.element].token
        share = (block.weight + 1) / slot_weights[token]
        scores[regions[block.element]] += share * template.new_text.get(
            token, slot_weights[token]
        )
    for token, index in {elements[index].token: index for index in candidates}.items():
        scores[regions[index]] += (
            0 if slot_weights[token] else template.new_text.get(token, 0)
        )

    headline_region = regions[headline.element] if headline else 0
    headline_subtree = (
        range(headline_region, elements[headline_region].end) if headline_region else ()
    )
    root = max(
        scores,
        key=lambda i: scores[i]
        * (ARTICLE_BONUS if articles[i] or i in headline_subtree else 1),
    )
    if articles[root] or root in headline_subtree:
        return articles[root] or headline_region
    is_section = is_repeated[root] and (
        elements[root].is_labelled or elements[root].name == "section"
    )
    return elements[root].parent if is_section else root
