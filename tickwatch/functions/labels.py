"""Display labels: chart flag titles and industry colours."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag_title(pct: Column, num_of_std_away: Column) -> Column:
    """'+' for a rise, else '-', then the score truncated toward zero ('+4' for 4.99).

    NULL when the score is NULL.
    """
    sign = F.when(pct > 0, F.lit("+")).otherwise(F.lit("-"))
    # Scores are non-negative; x - x % 1 truncates exactly in double arithmetic, and
    # formatting that double keeps every digit without the overflow of a bigint cast.
    whole = num_of_std_away - num_of_std_away % 1
    truncated = F.when(num_of_std_away.isNotNull(), F.format_string("%.0f", whole))
    return F.concat(sign, truncated)


def _channel(digest: Column, start: int) -> Column:
    return F.conv(F.substring(digest, start, 2), 16, 10)


def industry_color(industry: Column) -> Column:
    """Stable half-transparent colour from a hash of the industry text.

    The three channels are the first three bytes of the MD5 digest, so the colour depends
    only on the text and is the same on every run and cluster.
    """
    digest = F.md5(F.encode(industry, "UTF-8"))
    return F.when(industry.isNotNull(), F.concat(
        F.lit("rgba("), _channel(digest, 1), F.lit(","), _channel(digest, 3), F.lit(","),
        _channel(digest, 5), F.lit(",0.5)")))
