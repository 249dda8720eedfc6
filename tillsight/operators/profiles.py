"""Customer-dimension cleaning and demographic bands.

The CRM export spells gender many ways and uses 1900-01-01 as a placeholder
birth date; these expressions normalise both and derive age and income bands
for profiling segments.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.calendar import col
from tillsight.functions.numeric import switch_bands

# Placeholder birth date used by the CRM for "unknown".
PLACEHOLDER_BIRTH_DATE = datetime.date(1900, 1, 1)

# Age bands (lower bound inclusive); under 18 has no band.
AGE_BANDS = ((65, "65+"), (55, "55-64"), (45, "45-54"), (35, "35-44"), (25, "25-34"), (18, "18-24"))

# Yearly income bands (lower bound inclusive).
INCOME_BANDS = ((100000, "100000+"), (50000, "50000-99999"), (25000, "25000-49999"),
                (0, "under 25000"))


def normalize_gender(gender) -> Column:
    """Female / Male / Other from free-form text; empty or NULL gives NULL."""
    g = F.lower(F.trim(col(gender)))
    return (F.when(g.isin("f", "female"), F.lit("Female"))
            .when(g.isin("m", "male"), F.lit("Male"))
            .when(g.isNull() | (g == ""), F.lit(None).cast("string"))
            .otherwise(F.lit("Other")))


def clean_birth_date(birth_date) -> Column:
    b = col(birth_date)
    return F.when(b != F.lit(PLACEHOLDER_BIRTH_DATE), b)


def age_years(birth_date, on) -> Column:
    """Whole years from ``birth_date`` to the date ``on`` (birthday counted on the day)."""
    b, d = col(birth_date), col(on)
    before_birthday = (F.month(d) < F.month(b)) | ((F.month(d) == F.month(b)) & (F.dayofmonth(d) < F.dayofmonth(b)))
    return (F.year(d) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def age_band(age) -> Column:
    a = col(age)
    return switch_bands([(a >= lo, label) for lo, label in AGE_BANDS])


def income_band(income) -> Column:
    i = col(income)
    return switch_bands([(i >= lo, label) for lo, label in INCOME_BANDS[:-1]] +
                        [(i.isNotNull(), INCOME_BANDS[-1][1])])


def clean_shoppers(shoppers: DataFrame, age_on=datetime.date(2022, 12, 31)) -> DataFrame:
    """Normalised gender, placeholder birth dates removed, age and bands added."""
    on = age_on if isinstance(age_on, Column) else F.lit(age_on)
    birth = clean_birth_date("birth_date")
    age = age_years(birth, on)
    return shoppers.select(
        "customer_id", normalize_gender("gender").alias("gender"), birth.alias("birth_date"),
        age.alias("age"), age_band(age).alias("age_band"), "income",
        income_band("income").alias("income_band"), "occupation", "customer_segment",
        "home_city", "signup_date")
