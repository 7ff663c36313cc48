"""The composite row key of a listing."""

from pyspark.sql import Column, functions as F

from listingflow.schema import ROWKEY_PREFIX


def composite_row_key(model="model", price="price", mileage="mileage") -> Column:
    """``rowkey.`` + model + ``.`` + price + ``.`` + mileage.

    Numbers print as Java text (``18500.0``).  ``concat`` is used rather than
    ``concat_ws`` so that a null part gives a null key instead of a shorter
    one; callers default missing numbers to zero first.
    """
    def c(x):
        return F.col(x) if isinstance(x, str) else x
    return F.concat(F.lit(ROWKEY_PREFIX), c(model), F.lit("."),
                    c(price).cast("string"), F.lit("."), c(mileage).cast("string"))
