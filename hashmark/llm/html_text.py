"""Extract the visible text, title and links of a web page in linear time, even from malformed HTML."""

import html
import re
from dataclasses import dataclass
from itertools import batched

ATTRIBUTES_PATTERN = r"""(?:[^<>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
# An unclosed comment or script hides the rest of the page, as it does in a browser.
HIDDEN_CONTENT_PATTERN = rf"!--.*?(?:-->|\Z)|(script|style|noscript|template)(?=[\s/>]){ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</\1\s*>|\Z)"
# Also match unterminated tags so that no input is scanned twice.
MARKUP_RE = re.compile(
    rf"<(?:{HIDDEN_CONTENT_PATTERN}|(/?[a-z][^\s/<>]*+|[!?])({ATTRIBUTES_PATTERN})(>?))",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+(=)\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
LINK_TAGS = frozenset("a area iframe img link".split())
INLINE_TAGS = frozenset(
    "a abbr b bdi cite code em font i kbd mark q s small span strong sub sup time u var wbr".split()
)


@dataclass(frozen=True)
class Page:
    title: str | None
    text: str
    links: list[dict[str, str]]


def parse_page(markup: str) -> Page:
    """Parse HTML into a ``Page``. Non-inline tags start a new line; lines are trimmed and blank ones dropped."""
    leading_text, *tokens = MARKUP_RE.split(markup)
    title, links, lines = None, [], [[leading_text]]
    for _, tag, attributes, closing_bracket, tail_text in batched(tokens, 5):
        if not closing_bracket:
            lines[-1].append(f"<{tag}{attributes}{tail_text}" if tag else tail_text)
            continue
        tag = tag.lower()
        if tag.lstrip("/") in INLINE_TAGS:
            lines[-1].append(tail_text)
        else:
            lines.append([tail_text])
        if tag == "title" and title is None:
            title = _normalize_whitespace(tail_text)
        elif (
            tag in LINK_TAGS
            and (target := _extract_link_target(attributes)) is not None
        ):
            links.append({"tag": tag, "url": _normalize_whitespace(target)})
    normalized_lines = (
        _normalize_whitespace("".join(line)) for line in lines if line != [""]
    )
    return Page(title, "\n".join(filter(None, normalized_lines)), links)


def _extract_link_target(attributes: str) -> str | None:
    for name, has_value, *value_groups in ATTRIBUTE_RE.findall(attributes):
        if has_value and name.lower() in ("href", "src"):
            return "".join(value_groups)
    return None


def _normalize_whitespace(text: str) -> str:
    try:
        text = html.unescape(text)
    except ValueError:
        # A numeric character reference with thousands of digits cannot be parsed; leave the text escaped.
        pass
    return " ".join(text.split())
