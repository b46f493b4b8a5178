"""Main content extraction: select the wrapper slots that contain a page's article.

Each page is aligned with its site's wrapper so that blocks are scored on site-wide slot statistics. This finds even
a one-line article in the usual article slot, and treats text that is constant across pages as template text.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field

from tallymart.llm.html_tokens import HEADING_TAGS, WIDGET_TAGS
from tallymart.llm.wrappers import GROUP, TEXT, Term, align

# Tags, and words in a class, id or role, that indicate boilerplate.
BOILERPLATE_TAGS = WIDGET_TAGS | set("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright footer gdpr header hidden masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo related replies reply share sharing sidebar social
    sponsor sponsored subscribe toolbar topbar widget""".split()
)
CONTAINER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)
# Minimum share of the prose needed to descend into a container. Half is enough if it is marked up as article or main.
DOMINANT_SHARE = 0.75
MAX_LINK_DENSITY = 0.7
MIN_PAGES_FOR_TEMPLATE = 3


@dataclass
class _Block:
    """A page term (``own``) and its aligned wrapper term (``site``), which falls back to the page term if unmatched."""

    own: Term
    site: Term
    name: str
    words: set[str]
    children: list["_Block"] = field(default_factory=list)
    prose: float = 0.0
    has_title: bool = False

    @property
    def is_declared_main(self) -> bool:
        return self.name in ("article", "main") or "main" in self.words


def extract_article_text(
    page: list[Term], texts: list[str], wrapper: list[Term]
) -> str:
    """Return the article's text blocks in page order, one per line."""
    root = _match_to_wrapper(
        Term("div", page),
        Term("div", wrapper, pages=max((term.pages for term in wrapper), default=1)),
    )
    _strip_boilerplate(root, page_prose=root.prose)
    region = _find_article_region(root)
    slots = list(_iter_slots(region))
    # If the region is mostly constant, the pages are duplicates of one article, so its text is not template text.
    content_varies = (
        sum(slot.prose for slot, _ in slots if slot.site.digest is None)
        > region.prose / 2
    )
    min_template_pages = max(MIN_PAGES_FOR_TEMPLATE, region.site.pages / 2)

    positions = []
    for slot, parent in slots:
        is_template = (
            content_varies
            and slot.site.digest is not None
            and slot.site.pages >= min_template_pages
        )
        is_link_dense = (
            slot.site.link_chars > MAX_LINK_DENSITY * slot.site.chars
            and parent.name not in {"p", *HEADING_TAGS}
        )
        if not (is_template or is_link_dense) or (region.name, parent.name) == (
            "article",
            "h1",
        ):
            positions += slot.own.positions
    return "\n".join(texts[position] for position in sorted(positions))


def _match_to_wrapper(page_term: Term, site_term: Term) -> _Block:
    name, *words = (
        (GROUP,) if page_term.label.startswith(GROUP) else page_term.label.split()
    )
    block = _Block(page_term, site_term, name, set(words))
    if name == TEXT:
        # Score a variable slot by its mean non-link length. Divide again by the page count for constant text.
        block.prose = (site_term.chars - site_term.link_chars) / site_term.pages ** (
            1 if site_term.digest is None else 2
        )
    else:
        block.children = [
            _match_to_wrapper(child, site_child or child)
            for child, site_child in align(page_term.children, site_term.children)
            if child
        ]
        _update_block_stats(block)
    return block


def _update_block_stats(block: _Block) -> None:
    block.prose = sum(child.prose for child in block.children)
    block.has_title = block.name == "h1" or any(
        child.has_title for child in block.children
    )


def _strip_boilerplate(
    block: _Block, page_prose: float, in_article: bool = False
) -> None:
    in_article = in_article or block.name == "article"
    content_blocks = []
    for child in block.children:
        if (
            in_article
            and "header" in {child.name, *child.words}
            and child.name not in HEADING_TAGS
        ):
            content_blocks += _find_descendants(child, HEADING_TAGS)
        elif not _is_boilerplate(child, page_prose):
            if child.children:
                _strip_boilerplate(child, page_prose, in_article)
            content_blocks.append(child)
    block.children = content_blocks
    _update_block_stats(block)


def _is_boilerplate(block: _Block, page_prose: float) -> bool:
    """Check for boilerplate markers, exempting containers that wrap the article, such as a form or "sidebar-layout"."""
    if block.name == "main" or (
        block.name not in BOILERPLATE_TAGS and not block.words & BOILERPLATE_WORDS
    ):
        return False
    contains_article = any(_find_descendants(block, {"main"})) or (
        block.has_title and block.prose > page_prose / 2
    )
    return not (block.name in CONTAINER_TAGS and contains_article)


def _find_article_region(block: _Block) -> _Block:
    """Return the innermost container that holds most of the prose and still includes the title."""
    while block.name != "article" and block.children:
        titled_articles = [
            article
            for article in _find_descendants(block, {"article"})
            if article.has_title
        ]
        if len(titled_articles) == 1:
            return titled_articles[0]
        best_child = max(block.children, key=lambda child: child.prose)
        is_dominant = (
            best_child.prose
            >= (0.5 if best_child.is_declared_main else DOMINANT_SHARE) * block.prose
        )
        has_sibling_text = (
            any(child.name in ("p", *HEADING_TAGS) for child in block.children)
            and not best_child.is_declared_main
        )
        if best_child.name not in CONTAINER_TAGS or not is_dominant or has_sibling_text:
            break
        block = best_child
    return block


def _find_descendants(
    block: _Block, tags: frozenset[str] | set[str]
) -> Iterator[_Block]:
    """Yield the outermost descendants of ``block`` whose tag is in ``tags``."""
    for child in block.children:
        yield from [child] if child.name in tags else _find_descendants(child, tags)


def _iter_slots(block: _Block) -> Iterator[tuple[_Block, _Block]]:
    for child in block.children:
        yield from [(child, block)] if child.name == TEXT else _iter_slots(child)
