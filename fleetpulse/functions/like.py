r"""The server's ``LIKE`` rules as Java regular expressions, built with Spark expressions.

Rules: ``%`` is any run of characters, ``_`` one character, ``[a-z]`` a range or set,
``[^x]`` a negated set, and everything else (backslash included) is literal.  Matching
ignores case and trailing blanks of both the text and the pattern.  An unclosed ``[``
is taken literally, so no pattern can produce an invalid regular expression.

The translation runs once per pattern (on the small rule table); the log lines are
then matched with ``rlike`` inside whole-stage code generation.  ``rlike`` finds a match
anywhere, so a leading or trailing ``%`` simply drops the anchor at that end (``%abc%`` is
"contains abc") and the other ends are anchored with ``\A`` and ``\z``; this avoids the
backtracking that ``^.*abc.*$`` costs on long lines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a complete bracket class such as [a-z], [^x] or []x], or any single character.
_TOKEN = r"(?s)\[\^?\]?[^\]]*\]|."
# Characters that must be escaped outside a class, and inside one.
_META = r"([\\.^$|?*+()\[\]{}])"
_CLASS_META = r"([\\\[&])"
# What parts the plain ASCII runs of a pattern: classes, wildcards and other characters.
_NOT_LITERAL = r"(?s)\[\^?\]?[^\]]*\]|[%_]|[^\x00-\x7F]+"


def like_regex(pattern: Column | str) -> Column:
    """Regex (anchors included, no flags) equal to one ``LIKE`` pattern, trailing blanks dropped."""
    p = F.rtrim(F.col(pattern) if isinstance(pattern, str) else pattern)
    open_start = F.startswith(p, F.lit("%"))
    open_end = F.endswith(p, F.lit("%"))
    core = F.regexp_replace(p, r"\A%+|%+\z", "")
    tokens = F.regexp_extract_all(core, F.lit(_TOKEN), 0)

    def piece(t: Column) -> Column:
        inner = F.substring(t, 2, F.length(t) - 2)
        negated = F.startswith(inner, F.lit("^"))
        body = F.when(negated, F.substring(inner, 2, 1 << 20)).otherwise(inner)
        body = F.regexp_replace(body, _CLASS_META, r"\\$1")
        return (
            F.when(t == "%", F.lit("(?:.*?)"))
            .when(t == "_", F.lit("."))
            .when(F.length(t) > 1, F.concat(F.lit("["), F.when(negated, "^").otherwise(""), body, F.lit("]")))
            .otherwise(F.regexp_replace(t, _META, r"\\$1"))
        )

    body = F.array_join(F.transform(tokens, piece), "")
    return F.concat(
        F.when(open_start, F.lit("")).otherwise(F.lit("\\A")),
        body,
        F.when(open_end, F.lit("")).otherwise(F.lit("\\z")),
    )


def anchored(body: Column) -> Column:
    """A ``like_regex`` with its flags: case-insensitive and dot-matches-newline.

    Case folding is Unicode-aware only when the pattern holds a non-ASCII character; for
    ASCII patterns the cheaper ASCII folding gives the same matches.
    """
    unicode = F.regexp(body, F.lit("[^\\x00-\\x7F]"))
    return F.concat(F.when(unicode, F.lit("(?isu)(?:")).otherwise(F.lit("(?is)(?:")), body, F.lit(")"))


def like_rule(pattern: Column | str) -> Column:
    """A pattern made ready to be tested on many lines, as a struct of ``literal`` and ``regex``.

    ``literal`` is the longest run of plain ASCII characters that a match must contain, in lower case.
    ``regex`` is null where containing it is all that the pattern asks for.
    """
    p = F.rtrim(F.col(pattern) if isinstance(pattern, str) else pattern)
    pieces = F.transform(F.split(p, _NOT_LITERAL), lambda x: F.struct(F.length(x).alias("size"), x.alias("text")))
    contains = p.rlike(r"\A%+[\x00-\x7F&&[^%_\[]]*%+\z")
    return F.struct(
        F.lower(F.array_max(pieces)["text"]).alias("literal"), F.when(~contains, anchored(like_regex(pattern))).alias("regex")
    )


def matching_rules(text: str, rules: str) -> Column:
    """The elements of the array ``rules`` whose ``rule`` (a ``like_rule``) matches ``text``.

    Few lines contain a pattern's literal, so the regular expressions are seldom compiled.
    """
    def hit(folded: Column, rule: Column) -> Column:
        return F.contains(folded, rule["literal"]) & (rule["regex"].isNull() | matches(text, rule["regex"]))

    # An array of one text, so that it is folded once for all rules.
    folded = F.array(F.lower(like_text(text)))
    return F.flatten(F.transform(folded, lambda t: F.filter(rules, lambda r: hit(t, r["rule"]))))


def like_text(text: Column | str) -> Column:
    """The side of the comparison that a pattern is matched against."""
    return F.rtrim(F.col(text) if isinstance(text, str) else text)


def matches(text: Column | str, regex: Column) -> Column:
    """``text`` matched against a regex held in a column (null regex gives null)."""
    return F.regexp(like_text(text), regex)


def like_match(text: Column | str, pattern: Column | str) -> Column:
    """``text LIKE pattern`` with the server's rules (see the module notes), as one column."""
    return matches(text, anchored(like_regex(pattern)))
