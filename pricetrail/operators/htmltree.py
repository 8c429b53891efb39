"""A small HTML tree and selector helper used inside Spark tasks.

Pages are read with the standard library's ``html.parser`` into a flat,
document-ordered node list: every element knows the slice of the list its
subtree covers, so "first descendant that matches" and "all descendants that
match" are plain scans. The tree follows the usual lenient rules of that
parser: an end tag closes back to its nearest open match and is ignored when
nothing matches, void elements never hold children, unclosed elements stay open
to the end, and ``script``/``style`` bodies are raw text.

Text is the concatenation of the text nodes of a subtree with entities
decoded, comments and script or style bodies left out. A text node made only
of ASCII white space shrinks to one newline (if it has one) or one space, unless
the document is read with ``keep_space``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape
from html.parser import HTMLParser

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr basefont bgsound "
    "frame keygen menuitem spacer command image isindex nextid".split()
)
RAW_TEXT_TAGS = frozenset({"script", "style", "template"})
PRESERVE_SPACE_TAGS = frozenset({"pre", "textarea"})
ASCII_SPACE = " \n\t\f\r"


class Element:
    """One element: its tag, attributes, and the slice of the node list it spans.

    Attributes may be kept as their raw source text and read only when a
    selector first asks for them (most elements are rejected on the tag name).
    """

    __slots__ = ("tag", "_attrs", "_raw", "_classes", "start", "end")

    def __init__(self, tag: str, attrs: dict[str, str] | None, start: int, raw: str = ""):
        self.tag = tag
        self._attrs = attrs
        self._raw = raw
        self._classes = None
        self.start = start
        self.end = -1

    @property
    def attrs(self) -> dict[str, str]:
        if self._attrs is None:
            self._attrs = _parse_attrs(self._raw)
        return self._attrs

    @property
    def classes(self) -> list[str]:
        if self._classes is None:
            cls = self.attrs.get("class")
            self._classes = cls.split() if cls else []
        return self._classes


class _TreeBuilder(HTMLParser):
    def __init__(self, keep_space: bool) -> None:
        super().__init__(convert_charrefs=True)
        self.keep_space = keep_space
        self.nodes: list[Element | str] = []
        self.stack: list[Element] = []
        self.pending: list[str] = []

    def _flush(self) -> None:
        if not self.pending:
            return
        text = "".join(self.pending)
        self.pending = []
        tags = [e.tag for e in self.stack]
        if tags and tags[-1] in RAW_TEXT_TAGS:
            return
        if not self.keep_space and not PRESERVE_SPACE_TAGS.intersection(tags) and not text.strip(ASCII_SPACE):
            text = "\n" if "\n" in text else " "
        self.nodes.append(text)

    def _open(self, tag: str, attrs: list[tuple[str, str | None]]) -> Element:
        self._flush()
        el = Element(tag, {k: ("" if v is None else v) for k, v in attrs}, len(self.nodes))
        self.nodes.append(el)
        return el

    def handle_starttag(self, tag, attrs):
        el = self._open(tag, attrs)
        if tag in VOID_TAGS:
            el.end = len(self.nodes)
        else:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        el = self._open(tag, attrs)
        el.end = len(self.nodes)

    def handle_endtag(self, tag):
        self._flush()
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i].tag == tag:
                for el in self.stack[i:]:
                    el.end = len(self.nodes)
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.pending.append(data)

    def handle_comment(self, data):
        self._flush()

    def handle_decl(self, decl):
        self._flush()

    def handle_pi(self, data):
        self._flush()

    def unknown_decl(self, data):
        self._flush()

    def finish(self) -> list[Element | str]:
        self.close()
        self._flush()
        for el in self.stack:
            el.end = len(self.nodes)
        self.stack = []
        return self.nodes


class BadMarkup(ValueError):
    """A page that cannot be read to its end."""


class _Unusual(Exception):
    """Markup the fast reader does not handle; the page is read by the full parser."""


_START_TAG = re.compile(r"<([a-zA-Z][^\t\n\r\f />\x00]*)((?:\s+[^\s/>\"'=]+(?:\s*=\s*(?:\"[^\"]*\"|'[^']*'|[^\s>\"'=<`]+))?)*)\s*(/?)>")
_ATTR = re.compile(r"\s+([^\s/>\"'=]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>\"'=<`]+))?")
_END_TAG = re.compile(r"</([a-zA-Z][^\t\n\r\f />\x00]*)\s*>")
_RAW_END = {t: re.compile(rf"</{t}(?=[\t\n\r\f />])", re.IGNORECASE) for t in ("script", "style")}
_DOCTYPE = re.compile(r"<!doctype[^>]*>", re.IGNORECASE)


def _fast_nodes(html: str, keep_space: bool) -> list:
    """Read well-formed markup with a few regular expressions.

    Produces exactly the node list of the full parser for ordinary pages
    (tags, quoted or bare attributes, comments, a doctype, raw script and
    style bodies); anything else raises :class:`_Unusual`.
    """
    b = _TreeBuilder.__new__(_TreeBuilder)
    b.nodes, b.stack, b.pending, b.keep_space = [], [], [], keep_space
    nodes, stack = b.nodes, b.stack
    pos, n = 0, len(html)
    while pos < n:
        i = html.find("<", pos)
        if i < 0:
            b.pending.append(unescape(html[pos:]))
            break
        if i > pos:
            text = html[pos:i]
            b.pending.append(unescape(text) if "&" in text else text)
        nxt = html[i + 1:i + 2]
        if nxt.isascii() and nxt.isalpha():
            m = _START_TAG.match(html, i)
            if m is None:
                raise _Unusual
            tag, raw, closed = m.groups()
            tag = tag.lower()
            if b.pending:
                b._flush()
            el = Element(tag, None, len(nodes), raw)
            nodes.append(el)
            if closed or tag in VOID_TAGS:
                el.end = len(nodes)
            else:
                stack.append(el)
            pos = m.end()
            if tag in _RAW_END and not closed:
                e = _RAW_END[tag].search(html, pos)
                if e is None:
                    raise _Unusual
                if e.start() > pos:
                    b.pending.append(html[pos:e.start()])
                pos = e.start()
        elif nxt == "/":
            m = _END_TAG.match(html, i)
            if m is None:
                raise _Unusual
            b.handle_endtag(m.group(1).lower())
            pos = m.end()
        elif html.startswith("<!--", i):
            j = html.find("-->", i + 4)
            if j < 0 or "--!>" in html[i:j]:
                raise _Unusual
            b.handle_comment(html[i + 4:j])
            pos = j + 3
        else:
            m = _DOCTYPE.match(html, i)
            if m is None:
                raise _Unusual
            b.handle_decl(m.group(0)[2:-1])
            pos = m.end()
    b._flush()
    for el in b.stack:
        el.end = len(b.nodes)
    return b.nodes


def _parse_attrs(raw: str) -> dict[str, str]:
    """Attributes of a start tag's source text: names lower-cased, values unquoted and decoded."""
    out = {}
    for a in _ATTR.finditer(raw):
        v = a.group(2)
        if v is None:
            v = ""
        else:
            if v[:1] in "\"'":
                v = v[1:-1]
            if "&" in v:
                v = unescape(v)
        out[a.group(1).lower()] = v
    return out


def _full_nodes(html: str, keep_space: bool) -> list:
    builder = _TreeBuilder(keep_space)
    try:
        builder.feed(html)
        return builder.finish()
    except (AssertionError, ValueError) as error:
        raise BadMarkup(str(error)) from error


@dataclass(frozen=True)
class Step:
    """One selector step: a tag name (or any) and attribute conditions.

    ``cls`` matches when it is one of the element's class tokens or equals
    the whole token list (so a multi-word value must match all tokens in
    order); ``cls_exact`` requires the token list to equal it exactly;
    ``attrs`` require attribute values equal to the given text.
    """

    tag: str | None = None
    cls: str | None = None
    cls_exact: str | None = None
    attrs: tuple[tuple[str, str], ...] = ()

    def matches(self, el: Element) -> bool:
        if self.tag is not None and el.tag != self.tag:
            return False
        if self.cls is not None and self.cls not in el.classes and el.classes != self.cls.split():
            return False
        if self.cls_exact is not None and ("class" not in el.attrs or el.classes != self.cls_exact.split()):
            return False
        for name, value in self.attrs:
            if el.attrs.get(name) != value:
                return False
        return True


def step(tag: str | None = None, cls: str | None = None, cls_exact: str | None = None, **attrs: str) -> Step:
    """Build a :class:`Step`; attribute names use ``_`` for ``-`` (``data_disp``)."""
    return Step(tag, cls, cls_exact, tuple((k.replace("_", "-"), v) for k, v in attrs.items()))


class Document:
    """A parsed page."""

    __slots__ = ("nodes", "root")

    def __init__(self, html: str, fast: bool = True, keep_space: bool = False):
        try:
            self.nodes = _fast_nodes(html, keep_space) if fast else _full_nodes(html, keep_space)
        except _Unusual:
            self.nodes = _full_nodes(html, keep_space)
        self.root = Element("[document]", {}, -1)
        self.root.end = len(self.nodes)

    def find(self, scope: Element | None, st: Step) -> Element | None:
        """First descendant of ``scope`` matching ``st``, in document order."""
        nodes = self.nodes
        for i in range(scope.start + 1, scope.end):
            n = nodes[i]
            if type(n) is Element and st.matches(n):
                return n
        return None

    def find_all(self, scope: Element | None, st: Step) -> list[Element]:
        """Every descendant of ``scope`` matching ``st`` (nested matches included)."""
        nodes = self.nodes
        return [n for n in nodes[scope.start + 1:scope.end] if type(n) is Element and st.matches(n)]

    def path(self, scope: Element | None, steps: tuple[Step, ...]) -> Element | None:
        """Follow a chain of first matches; None when any step is missing."""
        cur = scope
        for st in steps:
            if cur is None:
                return None
            cur = self.find(cur, st)
        return cur

    def text(self, el: Element | None) -> str | None:
        if el is None:
            return None
        return "".join(n for n in self.nodes[el.start + 1:el.end] if type(n) is str)
