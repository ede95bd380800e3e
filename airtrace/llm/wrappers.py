"""Page wrappers by union-free inference, and the text they mark as content."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from difflib import SequenceMatcher
from html import unescape

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.S)
NAMED = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
SPACES = re.compile(r"\s+")
#: Elements without an end tag, those whose content is no markup, and those that stay within a line.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style noscript template textarea title iframe svg".split())
INLINE = set("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd mark q s samp small span strike "
             "strong sub sup time tt u var wbr".split())
MAIN = {"article", "main"}
#: Elements that can hold a whole article.
CONTAINERS = MAIN | set("html body div section center table tbody tr td".split())
#: Elements, and words in a class, id or role, of what stands around an article.
AROUND = set("nav header footer aside form button select dialog menu".split()) | RAW
AROUND_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer form header masthead menu modal nav navbar navigation newsletter "
    "notice notices popup promo promoted related reply replies search share sharing sidebar social sponsor sponsored "
    "subscribe toolbar widget".split())
#: Elements that hold an article or are one: their names tell how a page is set up, as in ``no-sidebar``.
WHOLE_PAGE = set("html body main article".split())
#: Parts of a name that say what an element lacks or goes with, and names of an article's own head.
ABOUT, HEAD_NAMES = set("no not has with without hide is".split()), set("header banner masthead".split())


@dataclass(frozen=True)
class Slot:
    """A place in a wrapper: a tag, or a text (``text`` is None where pages differ)."""

    path: str
    tag: str
    text: str | None = None
    optional: bool = False
    repeated: bool = False
    size: int = 0


def page_tokens(html: str) -> Iterator[tuple[str, str, str]]:
    """(path of open elements, tag or "", text) in page order.

    Broken markup is read as browsers do: a block ends an open paragraph, and
    an end tag closes what was left open inside.
    """
    kinds: list[str] = []
    paths = [""]
    at = 0
    while at < len(html):
        tag = TOKEN.search(html, at)
        if text := html[at : tag.start() if tag else len(html)]:
            yield paths[-1], "", text
        if not tag:
            return
        at = tag.end()
        closing, name = tag[1], (tag[2] or "").lower()
        if not name:
            continue
        if closing:
            depth = next((k for k in range(len(kinds) - 1, -1, -1) if kinds[k] == name), None)
            if depth is not None:
                del kinds[depth:], paths[depth + 1 :]
            yield paths[-1], "/" + name, ""
            continue
        if name not in INLINE:
            ended = {"p", "li"} if name == "li" else {"p"}
            inner = next((k for k in range(len(kinds) - 1, -1, -1) if kinds[k] in ended or kinds[k] in ("ul", "ol", "table", "div")), None)
            if inner is not None and kinds[inner] in ended:
                del kinds[inner:], paths[inner + 1 :]
        values = " ".join(m[1] or m[2] or m[3] or "" for m in NAMED.finditer(tag[3] or ""))
        names = sorted({part for value in values.lower().split() for part in name_parts(name, value)})
        yield paths[-1], name, ""
        if name in RAW:
            end = re.compile(rf"</{name}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif name not in VOID and not (tag[3] or "").endswith("/"):
            kinds.append(name)
            paths.append("/".join([*paths[-1:], ".".join([name, *names])]).lstrip("/"))


def name_parts(element: str, value: str) -> list[str]:
    """The words of a class, id or role that say what an element is."""
    parts = re.findall("[a-z]+", value)
    if ABOUT.intersection(parts[:1]) or element in WHOLE_PAGE and len(parts) > 1:
        return []
    return parts


def folded(slots: list[Slot]) -> list[Slot]:
    """Neighbouring stretches with the same tags become one, marked as repeated."""
    width = 1
    while width <= min(60, len(slots) // 2):
        at, out = 0, []
        while at < len(slots):
            out.append(slots[at])
            at += 1
            while len(out) >= width and _keys(out[-width:]) == _keys(slots[at : at + width]):
                out[-width:] = [
                    replace(_same(a, b), repeated=True) for a, b in zip(out[-width:], slots[at : at + width])]
                at += width
        slots = out
        width += 1
    return slots


def _keys(slots: list[Slot]) -> list[tuple[str, str]]:
    return [(s.path, s.tag) for s in slots]


def _same(a: Slot, b: Slot) -> Slot:
    return replace(a, text=a.text if a.text == b.text else None, size=a.size + b.size,
                   optional=a.optional or b.optional, repeated=a.repeated or b.repeated)


def page_slots(html: str) -> list[Slot]:
    cleaned = ((path, tag, SPACES.sub(" ", text).strip()) for path, tag, text in page_tokens(html))
    return folded([Slot(path, tag, text or None, size=len(text)) for path, tag, text in cleaned if tag or text])


def aligned(wrapper: list[Slot], page: list[Slot]) -> list[Slot]:
    """The wrapper that also fits ``page``: what only one of them has becomes optional."""
    merged = []
    for kind, a, b, c, d in SequenceMatcher(None, _keys(wrapper), _keys(page), autojunk=False).get_opcodes():
        if kind == "equal":
            merged += [_same(x, y) for x, y in zip(wrapper[a:b], page[c:d])]
        else:
            merged += [replace(s, optional=True) for s in wrapper[a:b] + page[c:d]]
    return folded(merged)


def infer_wrapper(pages: list[str]) -> list[Slot]:
    """A wrapper for pages of one host, from aligning one after the other."""
    wrapper: list[Slot] = []
    for html in pages:
        slots = page_slots(html)
        wrapper = aligned(wrapper, slots) if wrapper else slots
    return wrapper


def stands_around(path: str) -> bool:
    """Whether a path leads through something that stands around or between articles."""
    inside = False
    for element in path.split("/"):
        name, *names = element.split(".")
        named = AROUND_NAMES.intersection(names) - (HEAD_NAMES if inside else set())
        if named and name not in ("html", "body") or name in AROUND and not (inside and name == "header"):
            return True
        inside |= name in MAIN
    return False


def in_main(path: str) -> bool:
    return any(x.partition(".")[0] in MAIN or "main" in x.split(".")[1:] for x in path.split("/"))


def block_path(path: str) -> str:
    """The path up to the innermost element that is no part of a line."""
    elements = path.split("/")
    while elements and elements[-1].partition(".")[0] in INLINE:
        elements.pop()
    return "/".join(elements)


def content_element(wrapper: list[Slot], paths: set[str]) -> str:
    """Path of the element that holds the article on pages with text blocks on ``paths``.

    It is the innermost container with more than half of the text that differs
    between pages, or the outermost article or main element on the way there.
    """
    texts = [s for s in wrapper if not s.tag and not stands_around(s.path) and block_path(s.path) in paths]
    texts = [s for s in texts if s.text is None and s.size] or texts
    total, found = sum(s.size for s in texts), ""
    while not in_main(found):
        sizes: dict[str, int] = {}
        for slot in texts:
            if within(slot.path, found):
                inner = "/".join(slot.path.split("/")[: len(found.split("/")) + 1 if found else 1])
                sizes[inner] = sizes.get(inner, 0) + slot.size
        inner = max(sorted(sizes), key=sizes.get, default="")
        if inner in ("", found) or 2 * sizes[inner] <= total or inner.rpartition("/")[2].partition(".")[0] not in CONTAINERS:
            break
        found = inner
    return found


def within(path: str, element: str) -> bool:
    return not element or f"{path}/".startswith(f"{element}/")


def text_blocks(html: str) -> list[tuple[str, str]]:
    """(path, text) of each block of text that doesn't stand around articles."""
    blocks: list[tuple[str, list[str]]] = [("", [])]
    for path, tag, text in page_tokens(html):
        if tag:
            if tag.lstrip("/") not in INLINE:
                blocks.append(("", []))
            elif tag == "br":
                blocks[-1][1].append(" ")
        elif not stands_around(path):
            blocks[-1] = block_path(path), [*blocks[-1][1], text]
    cleaned = ((path, SPACES.sub(" ", unescape("".join(texts))).strip()) for path, texts in blocks)
    return [(path, text) for path, text in cleaned if text]
