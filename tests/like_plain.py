"""An independent, plain-Python statement of the server's LIKE rules, for tests."""

from __future__ import annotations

import re


def like_to_python_regex(pattern: str) -> re.Pattern:
    """Translate by scanning: %, _, [set], [^set]; an unclosed [ is literal; the rest is literal."""
    pattern = pattern.rstrip(" ")
    out, i = [], 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "%":
            out.append(".*")
        elif ch == "_":
            out.append(".")
        elif ch == "[":
            j = i + 1
            if j < len(pattern) and pattern[j] == "^":
                j += 1
            if j < len(pattern) and pattern[j] == "]":
                j += 1
            close = pattern.find("]", j)
            if close == -1:
                out.append(re.escape(ch))
            else:
                body = pattern[i + 1:close]
                neg = body.startswith("^")
                if neg:
                    body = body[1:]
                body = body.replace("\\", "\\\\").replace("[", "\\[").replace("&", "\\&")
                out.append("[" + ("^" if neg else "") + body + "]")
                i = close
        else:
            out.append(re.escape(ch))
        i += 1
    return re.compile("".join(out), re.IGNORECASE | re.DOTALL)


def like(text: str | None, pattern: str | None) -> bool:
    if text is None or pattern is None:
        return False
    return like_to_python_regex(pattern).fullmatch(text.rstrip(" ")) is not None
