"""Words of whole texts, also in scripts that put no spaces between words."""

from __future__ import annotations

import re

#: Characters of Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese, which stand for words of their own.
UNSPACED = "฀-࿿က-႟ក-៿぀-ヿ㐀-䶿一-鿿豈-﫿\U00020000-\U0003ffff"
_UNSPACED = re.compile(f"[{UNSPACED}]")
#: Runs without white space, cut at unspaced characters.
WORD = re.compile(rf"[{UNSPACED}]|[^\s{UNSPACED}]+")
#: Runs of letters and digits, cut at unspaced characters.
PLAIN_WORD = re.compile(rf"[{UNSPACED}]|[^\W_{UNSPACED}]+")


def split_words(text: str) -> list[str]:
    """The matches of ``WORD``; quick for texts without unspaced characters."""
    return text.split() if text.isascii() or not _UNSPACED.search(text) else WORD.findall(text)
