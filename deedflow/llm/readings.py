"""Tokenize text into two integer array representations and hash their windows, using only DataFrame operations.

The *literal* representation is the hash of each lowercased token. The *template* representation replaces numbers,
units and names with typed placeholders, treating a multi-word number or name as one token. Both drop punctuation.
In scripts written without spaces, each character is a token.
"""

from pyspark.sql import DataFrame

from deedflow.functions.sql import with_columns, with_columns_once, text

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, currency and other quantities. UNIT_NAMES also match in the plural.
UNIT_SYMBOLS = "mm cm km ft mi mg kg lb lbs oz ml mph kph sec min hr hrs usd eur gbp inches feet percent".split()
UNIT_NAMES = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch foot yard mile milligram gram
    kilogram tonne ton ounce pound milliliter millilitre liter litre pint quart gallon cup second minute hour day week
    month year cent dollar euro degree watt volt joule newton calorie acre hectare
""".split()
UNITS = [*UNIT_SYMBOLS, *UNIT_NAMES, *(f"{name}s" for name in UNIT_NAMES)]
# English stop words that are never treated as names, even when capitalized at the start of a sentence.
FUNCTION_WORDS = """
    a about after all also an and any are as at be because before both but by can could did do does each every for from
    had has have he her here him his how i if in into is it its me my no not now of on or our she should since so some
    than that the their them then there these they this those to us was we were what when where which while who whom
    whose why with would you your
""".split()

# Placeholder codes that replace token hashes in a template. Odd values mark tokens that could be a name.
NUMBER, NAME, UNIT = 2, 3, 4

# Thai, Lao, Tibetan, Myanmar, Khmer, kana and Chinese characters.
_UNSPACED_SCRIPT_RANGES = r"\x{E00}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"
_LETTERS_PATTERN = (
    rf"[a-z]*+(?:[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPT_RANGES}]][a-z]*+)*+"
)
_NUMBER_PATTERN = r"\p{N}++(?:[.,]\p{N}++)*+"
# Names are delimited with control characters so that the whole text can be lowercased in one pass.
_OPEN, _CLOSE = "\x01", "\x02"


def read(texts_df: DataFrame, with_templates: bool = True) -> DataFrame:
    """Tokenize ``text``, replacing it with ``is_template``, ``tokens`` and ``kinds`` in one row per representation.

    ``kinds`` holds the token hashes or placeholder codes. For a single-token text, the literal ``kinds`` is padded
    with a sentinel so that it matches only other single-token texts, not every occurrence of the word.
    """
    name_tail_pattern = (
        rf"\p{{Ll}}{_LETTERS_PATTERN}(?: \p{{Lu}}\p{{Ll}}{_LETTERS_PATTERN})*+"
    )
    name_pattern = rf"\p{{Lu}}(?<![\p{{L}}\p{{M}}].)(?<!(?=(?i:{_word_alternation(FUNCTION_WORDS + NUMBER_WORDS)})).){name_tail_pattern}"
    marked_text = f"regexp_replace(replace(replace(text, '-', ' '), '{_OPEN}', ' '), {text(name_pattern)}, '{_OPEN}$0{_CLOSE}')"
    number_tail_pattern = rf"(?:(?:(?<=hundred|thousand) and)? (?:{_NUMBER_PATTERN}|{_word_alternation(NUMBER_WORDS)}))*+"
    word_pattern = rf"(?=[a-z])(?:{_word_alternation(NUMBER_WORDS)}{number_tail_pattern}|{_LETTERS_PATTERN})"
    other_pattern = rf"{_OPEN}[^{_CLOSE}]++|{_NUMBER_PATTERN}{number_tail_pattern}|[\p{{L}}&&[{_UNSPACED_SCRIPT_RANGES}]]\p{{M}}*+|\p{{L}}{_LETTERS_PATTERN}"
    matches = f"regexp_extract_all(replace(lower({marked_text}), 'ß', 'ss'), {text(f'({word_pattern}|{other_pattern})[ ,.]*+')}, 1)"

    literal_tokens = f"split(replace(array_join(found, ' '), '{_OPEN}'), ' ')"
    kind_expr = f"""CASE
        WHEN token < 'a' THEN if(token < '0', {NAME}, {NUMBER})
        WHEN contains(token, ' ') THEN {NUMBER}
        WHEN token NOT IN ({", ".join(map(text, FUNCTION_WORDS + NUMBER_WORDS + UNITS))}) THEN xxhash64(token) | 1
        WHEN token IN ({", ".join(map(text, FUNCTION_WORDS))}) THEN xxhash64(token) & ~1
        ELSE if(token IN ({", ".join(map(text, UNITS))}), {UNIT}, {NUMBER}) END"""
    exploded_df = with_columns(
        with_columns_once(texts_df, found=matches).drop("text"),
        is_template="explode(array(false, true))",
    )
    return with_columns_once(
        exploded_df.filter(
            f"size(found) > 0 AND ({with_templates} OR NOT is_template)"
        ),
        tokens=f"if(is_template, found, {literal_tokens})",
        kinds=f"""CASE
            WHEN is_template THEN transform(tokens, token -> {kind_expr})
            WHEN size(tokens) = 1 THEN array(xxhash64(tokens[0]), 0L)
            ELSE transform(tokens, token -> xxhash64(token)) END""",
    ).drop("found")


def window_hash(max_width: int) -> str:
    """Return SQL that hashes ``width`` elements of ``kinds`` (at most ``max_width``), starting at index ``at``.

    At positions whose ``mask`` bit is set, any token that could be a name is hashed as ``NAME``.
    """

    def masked_kind_at(offset: int) -> str:
        kind = f"get(kinds, at + {offset})"
        return f"if({offset} >= width, NULL, if(shiftright(mask, {offset}) & {kind} & 1 = 1, {NAME}, {kind}))"

    return f"xxhash64(is_template, {', '.join(map(masked_kind_at, range(max_width)))})"


def slot_values(max_width: int) -> str:
    """Return SQL for the hash of each placeholder's value in the ``window_hash`` window, with null elsewhere.

    Names are hashed by their last word.
    """

    def slot_value_at(offset: int) -> str:
        token = f"replace(get(tokens, at + {offset}), '{_OPEN}')"
        kind = f"get(kinds, at + {offset})"
        return f"""CASE
            WHEN shiftright(mask, {offset}) & 1 = 1 OR {kind} = {NAME} THEN xxhash64(substring_index({token}, ' ', -1))
            WHEN {kind} IN ({NUMBER}, {UNIT}) THEN xxhash64({token}) END"""

    return f"slice(array({', '.join(map(slot_value_at, range(max_width)))}), 1, width)"


def _word_alternation(words: list[str]) -> str:
    """Build a regex matching any of ``words`` in full. A prefix lookahead skips the alternation for most others."""
    prefix_chars = (
        "".join(sorted({word[i] for word in words}))
        for i in range(min(map(len, words)))
    )
    return rf"(?={''.join(f'[{chars}]' for chars in prefix_chars)})(?:{'|'.join(words)})(?![\p{{L}}\p{{M}}])"
