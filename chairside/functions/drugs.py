"""Drug lists stored as JSON text on prescriptions.

The stored text can be an array of {name, dosage, frequency} objects with parts missing, a lone
object, a JSON string (a drug name typed as plain text), an empty array, blank, null or cut-off
text. It is parsed once into a VARIANT; each shape maps to a list of elements natively.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EN_DASH_SEP = " – "  # separator between name, dosage and frequency (U+2013)


def drug_elements(drugs: Column) -> Column:
    """array<struct<is_object, name, dosage, frequency>> of a stored drug list (empty when none)."""
    # The parser stops at the end of the first value. With a value behind it, text that goes on after it is no JSON.
    both = F.try_parse_json(F.concat(F.lit("["), drugs, F.lit(',"end"]')))
    closed = F.try_variant_get(both, "$[1]", "string") == "end"
    v = F.when(closed & F.try_variant_get(both, "$[2]", "variant").isNull(), F.try_parse_json(drugs))
    shape = F.schema_of_variant(v)

    def element(e: Column) -> Column:
        is_obj = F.schema_of_variant(e).startswith("OBJECT")
        return F.struct(
            is_obj.alias("is_object"),
            F.try_variant_get(e, "$.name", "string").alias("name"),
            F.try_variant_get(e, "$.dosage", "string").alias("dosage"),
            F.try_variant_get(e, "$.frequency", "string").alias("frequency"))

    string_elem = F.struct(F.lit(True).alias("is_object"), F.try_variant_get(v, "$", "string").alias("name"),
                           F.lit(None).cast("string").alias("dosage"), F.lit(None).cast("string").alias("frequency"))
    elements = (F.when(shape.startswith("ARRAY"), F.transform(F.try_variant_get(v, "$", "array<variant>"), element))
                .when(shape.startswith("OBJECT"), F.array(element(v)))
                .when(shape == "STRING", F.array(string_elem)))
    return F.coalesce(elements, F.array().cast(
        "array<struct<is_object:boolean,name:string,dosage:string,frequency:string>>"))


def drug_line(e: Column) -> Column:
    """'name – dosage – frequency' of one element; absent or empty parts are skipped."""
    def part(c: Column) -> Column:
        return F.when(c.isNotNull() & (c != ""), F.concat(F.lit(EN_DASH_SEP), c)).otherwise(F.lit(""))

    line = F.concat(F.coalesce(e["name"], F.lit("")), part(e["dosage"]), part(e["frequency"]))
    return F.when(e["is_object"], line).otherwise(F.lit(""))


def drugs_json(names: Column, dosages: Column | None = None, frequencies: Column | None = None) -> Column:
    """JSON text of a drug list built from parallel arrays of names, dosages and frequencies."""
    items = F.arrays_zip(names.alias("name"), (dosages if dosages is not None else F.array()).alias("dosage"),
                         (frequencies if frequencies is not None else F.array()).alias("frequency"))
    return F.to_json(items)
