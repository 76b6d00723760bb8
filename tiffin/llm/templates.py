"""Normalise text into templates, with typed placeholders for tokens that may vary between copies.

"Ada ran 5 km" and "Bo ran twelve miles" both become ``<name> ran <number> <unit>``. Tokens are
classified independently of context, so a passage has the same template wherever it appears.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_extract_all,
    replace,
    transform,
    upper,
    when,
    zip_with,
)

NAME = "<name>"
NUMBER = "<number>"
UNIT = "<unit>"
PRONOUN = "<pronoun>"

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, speed, currency and percentage.
UNIT_WORDS = """
    mm cm m km millimeter millimeters centimeter centimeters meter meters kilometer kilometers
    millimetre millimetres centimetre centimetres metre metres kilometre kilometres
    inch inches ft foot feet yd yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces
    lb lbs pound pounds
    ml liter liters litre litres cup cups pint pints quart quarts gallon gallons
    ms sec second seconds min minute minutes hr hrs hour hours
    day days week weeks month months year years mph kph knots
    cent cents dollar dollars euro euros rupee rupees yen $ € £ ¥ ₹ percent % degree degrees °
""".split()

# Gendered pronouns can change when names are substituted.
PRONOUNS = "he she him her his hers himself herself".split()

# A token is a word, a number, or a single character (kana, CJK ideograph, numeral or unit symbol).
_UNSPACED_SCRIPT_RANGES = r"\u3040-\u30ff\u4e00-\u9fff"
_TOKEN_PATTERN = (
    rf"[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPT_RANGES}]]++"
    r"|[0-9]++(?:[.,][0-9]++)*+"
    rf"|[{_UNSPACED_SCRIPT_RANGES}\p{{N}}$€£¥₹%°]"
)


def extract_tokens(text: Column) -> Column:
    """Split text into tokens, preserving case. Punctuation and whitespace act only as delimiters."""
    # Normalise the sharp s: uppercasing expands it to "SS", and lowercasing does not restore it.
    return regexp_extract_all(
        replace(text, lit("ß"), lit("ss")), lit(_TOKEN_PATTERN), 0
    )


def lowercase_tokens(tokens: Column) -> Column:
    """Convert each token to lowercase."""
    return transform(tokens, lambda token: lower(token))


def build_template(tokens: Column, words: Column) -> Column:
    """Map each token to its placeholder, falling back to its lowercase form in ``words``.

    Any mixed-case word is treated as a name. This includes the first word of a sentence, which is
    harmless because it applies equally to every copy.
    """

    def normalise_token(token: Column, word: Column) -> Column:
        return (
            when(
                F.ascii(word).between(ord("0"), ord("9")) | word.isin(NUMBER_WORDS),
                NUMBER,
            )
            .when(word.isin(UNIT_WORDS), UNIT)
            .when(word.isin(PRONOUNS), PRONOUN)
            .when((token != word) & (token != upper(token)), NAME)
            .otherwise(word)
        )

    return zip_with(tokens, words, normalise_token)


def is_placeholder(element: Column) -> Column:
    """Return whether a template element is a placeholder."""
    return element.startswith("<")
