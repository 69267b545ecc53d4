"""Demographics derived from the id-card number carried in the payload.

An 18-character id card holds a 6-digit area code, the birth date as
``yyyyMMdd`` in characters 7-14, a 3-digit sequence whose last digit
(character 17) is odd for men and even for women, and a check character.
Ids are not validated: malformed ids give null or out-of-band ages, never errors.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from admart.model import AGE_BANDS, DAY, GENDER_FEMALE, GENDER_MALE, NO_AGE_BAND


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _day(as_of: str | Column | None) -> Column:
    """The reference date of an age: the row's day unless another date is given."""
    if as_of is None:
        return F.try_to_date(F.col(DAY), "yyyy-MM-dd")
    if isinstance(as_of, str):
        return F.lit(as_of).cast("date")
    return as_of


def age_by_year(idcard: str | Column = "idcard", as_of: str | Column | None = None) -> Column:
    """Calendar-year age: the year of ``as_of`` minus digits 7-10 of the first run of ten ASCII digits."""
    birth_year = F.regexp_extract(_col(idcard), r"[0-9]{6}([0-9]{4})", 1)
    return (F.year(_day(as_of)) - birth_year.try_cast("int")).cast("int")


def _birth_date(idcard: str | Column) -> Column:
    return F.try_to_date(F.substring(_col(idcard), 7, 8), "yyyyMMdd")


def age_by_days(idcard: str | Column = "idcard", as_of: str | Column | None = None) -> Column:
    """Elapsed-day age: whole 365-day years from the birth date in characters 7-14 to ``as_of``."""
    days = F.datediff(_day(as_of), _birth_date(idcard))
    return F.floor(days / F.lit(365)).cast("int")


def gender_code(idcard: str | Column = "idcard") -> Column:
    """1 when the 17th digit of the first run of seventeen ASCII digits is odd, 0 when even, else null."""
    digit = F.regexp_extract(_col(idcard), r"[0-9]{16}([0-9])", 1).try_cast("int")
    return (digit % 2).cast("int")


def gender_label(idcard: str | Column = "idcard") -> Column:
    """'男' when character 17 is an odd digit, '女' when it is even, else null."""
    ch = F.substring(_col(idcard), 17, 1)
    digit = F.when(ch.rlike("^[0-9]$"), ch.cast("int"))
    return F.when(digit % 2 == 1, F.lit(GENDER_MALE)).when(digit % 2 == 0, F.lit(GENDER_FEMALE))


def age_band(age: str | Column = "age", bands: list[tuple[str, int, int]] | None = None) -> Column:
    """Band code of an age; '' for a null age or one outside every band."""
    a = _col(age)
    expr = None
    for code, lo, hi in bands or AGE_BANDS:
        cond = (a >= lo) & (a <= hi)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(F.lit(NO_AGE_BAND))


def idcard_class(idcard: str | Column = "idcard") -> Column:
    """Shape of an id card: 'absent', 'id18', 'bad_date', 'id15' or 'other'.

    'id18' is 17 ASCII digits and a digit or upper-case X with a real birth date;
    'bad_date' has that shape with an impossible date. The check character is not verified.
    """
    c = _col(idcard)
    shaped18 = c.rlike(r"^[0-9]{17}[0-9X]\z")
    return (
        F.when(c.isNull(), F.lit("absent"))
        .when(shaped18 & _birth_date(c).isNotNull(), F.lit("id18"))
        .when(shaped18, F.lit("bad_date"))
        .when(c.rlike(r"^[0-9]{15}\z"), F.lit("id15"))
        .otherwise(F.lit("other"))
    )


def register_age_band(spark: SparkSession, name: str = "age_band") -> None:
    """Make the age banding callable from SQL text as a native SQL function."""
    cases = " ".join(f"WHEN age BETWEEN {lo} AND {hi} THEN '{code}'" for code, lo, hi in AGE_BANDS)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(age INT) RETURNS STRING "
        f"RETURN CASE {cases} ELSE '{NO_AGE_BAND}' END"
    )
