"""Parsing expressions for the two ``::``-separated text feeds.

Each parser returns a struct column ``status`` plus typed fields; a field is
null unless the line passed every check. The checks are plain SQL string
functions, so parsing runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelstats.functions.text import strip_outer

# Rating values on the half-star grid.
RATING_GRID = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]

# Valid rating times: from 1995-01-01 up to but excluding 2010-01-01 (UTC).
EPOCH_FROM = 788918400
EPOCH_UNTIL = 1262304000

INTEGER = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def valid_rating(c: Column) -> Column:
    return c.isNotNull() & c.isin(RATING_GRID)


def valid_epoch(c: Column) -> Column:
    return c.isNotNull() & (c >= EPOCH_FROM) & (c < EPOCH_UNTIL)


def parse_rating_line(line: Column) -> dict[str, Column]:
    """``user::movie::rating::epoch`` → status and typed fields.

    Status is the first failed check: 'empty', 'fields', 'user', 'movie',
    'rating', 'epoch'; else 'ok'.
    """
    s = strip_outer(line)
    parts = F.split(s, "::", -1)
    user_txt, movie_txt = F.get(parts, 0), F.get(parts, 1)
    rating_txt, epoch_txt = F.get(parts, 2), F.get(parts, 3)
    user = F.when(user_txt.rlike(INTEGER), user_txt.try_cast("bigint"))
    movie = F.when(movie_txt.rlike(INTEGER), movie_txt.try_cast("bigint"))
    rating = F.when(rating_txt.rlike(DECIMAL), rating_txt.try_cast("double"))
    epoch = F.when(epoch_txt.rlike(INTEGER), epoch_txt.try_cast("bigint"))
    status = (
        F.when(s == "", "empty")
        .when(F.size(parts) != 4, "fields")
        .when(user.isNull(), "user")
        .when(movie.isNull(), "movie")
        .when(~valid_rating(rating), "rating")
        .when(~valid_epoch(epoch), "epoch")
        .otherwise("ok")
    )
    ok = status == "ok"
    return {
        "status": status,
        "user_id": F.when(ok, user),
        "movie_id": F.when(ok, movie),
        "rating": F.when(ok, rating),
        "epoch_s": F.when(ok, epoch),
    }


# movie :: title (may hold '::') :: genres — first field before the first
# separator, genres after the last one.
FILM_LINE = r"(?s)^(.*?)::(.*)::(.*)$"


def parse_film_line(line: Column) -> dict[str, Column]:
    """``movie::title::genres`` → status and typed fields.

    Status is the first failed check: 'empty', 'fields' (fewer than three
    fields or empty genres), 'movie', 'title'; else 'ok'.
    """
    s = strip_outer(F.regexp_replace(line, "^\ufeff", ""))
    has_fields = s.rlike(FILM_LINE)
    movie_txt = F.regexp_extract(s, FILM_LINE, 1)
    title_raw = F.regexp_extract(s, FILM_LINE, 2)
    genres = F.regexp_extract(s, FILM_LINE, 3)
    title = strip_outer(title_raw)
    movie = F.when(movie_txt.rlike(INTEGER), movie_txt.try_cast("bigint"))
    status = (
        F.when(s == "", "empty")
        .when(~has_fields | (genres == ""), "fields")
        .when(movie.isNull(), "movie")
        .when(title == "", "title")
        .otherwise("ok")
    )
    ok = status == "ok"
    return {
        "status": status,
        "movie_id": F.when(ok, movie),
        "title": F.when(ok, title),
        "genres": F.when(ok, genres),
    }


def parse_film_entry(line: Column) -> dict[str, Column]:
    """``movie::title::genres`` of a whole catalog → status and typed fields. Title and
    genres stay as written; a catalog may leave genres empty, which gives null.

    Status is the first failed check: 'fields', 'movie'; else 'ok'.
    """
    movie_txt = F.regexp_extract(line, FILM_LINE, 1)
    movie = F.when(movie_txt.rlike(INTEGER), movie_txt.try_cast("bigint"))
    status = F.when(~line.rlike(FILM_LINE), "fields").when(movie.isNull(), "movie").otherwise("ok")
    ok = status == "ok"
    return {"status": status, "movie_id": F.when(ok, movie), "title": F.when(ok, F.regexp_extract(line, FILM_LINE, 2)),
            "genres": F.when(ok, F.nullif(F.regexp_extract(line, FILM_LINE, 3), F.lit("")))}
