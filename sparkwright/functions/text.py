"""Text normalisation and tokenisation as Spark expressions (Unicode-aware regular expressions)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The English stop-word list shipped with Spark ML (StopWordsRemover's default), in its order.
ENGLISH_STOP_WORDS = tuple("""
i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she her hers herself it
its itself they them their theirs themselves what which who whom this that these those am is are was were be been
being have has had having do does did doing a an the and but if or because as until while of at by for with about
against between into through during before after above below to from up down in out on off over under again further
then once here there when where why how all any both each few more most other some such no nor not only own same so
than too very s t can will just don should now i'll you'll he'll she'll we'll they'll i'd you'd he'd she'd we'd
they'd i'm you're he's she's it's we're they're i've we've you've they've isn't aren't wasn't weren't haven't hasn't
hadn't don't doesn't didn't won't wouldn't shan't shouldn't mustn't can't couldn't cannot could here's how's let's
ought that's there's what's when's where's who's why's would
""".split())


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def normalize_text(col: Column | str) -> Column:
    """Lower-case (Unicode rules), then drop every character that is neither a word character nor white space."""
    return F.regexp_replace(F.lower(_c(col)), r"(?U)[^\p{L}\p{M}\p{Nd}\p{Pc}\s]", "")


def tokenize(col: Column | str) -> Column:
    """Split at runs of Unicode white space, keeping case and punctuation; NULL or blank text gives []."""
    c = _c(col)
    return F.when(c.isNull(), F.array().cast("array<string>")).otherwise(
        F.regexp_extract_all(c, F.lit(r"(?U)\S+"), 0)
    )


def remove_stop_words(tokens: Column | str, stop_words=ENGLISH_STOP_WORDS) -> Column:
    """Tokens not in ``stop_words`` (case-sensitive), repeats and order kept."""
    stop = F.array(*[F.lit(w) for w in stop_words])
    return F.filter(_c(tokens), lambda t: ~F.array_contains(stop, t))
