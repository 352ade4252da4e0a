"""Text rendering of doubles and vectors in the JVM style.

Coordinates are written as the shortest decimal that reads back to the same
double, with at least one fractional digit, switching to scientific notation
(``1.0E7``, ``1.0E-4``) when the magnitude is at least 1e7 or below 1e-3.
NaN and infinities are ``NaN``, ``Infinity`` and ``-Infinity``.

Spark's own ``CAST(double AS STRING)`` uses the JVM's ``Double.toString``,
which on older JVMs sometimes prints more digits than needed (for example
``2.82879384806159008E17``), so whole Arrow columns are rendered at once instead.
Null handling stays in the JVM: a null array or a null element gives null.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _make_formatter():
    """Build the formatter as a closure so Spark ships it to workers by value."""
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    def scientific(magnitudes: pa.Array) -> pa.Array:
        """Positive finite numbers as one digit, a fraction and an exponent."""
        pattern = r"^(?P<whole>[0-9]+)(?:\.(?P<frac>[0-9]+))?(?:e(?P<exp>[+-]?[0-9]+))?$"
        whole, frac, exponent = pc.extract_regex(magnitudes.cast(pa.string()), pattern).flatten()
        digits = pc.binary_join_element_wise(whole, frac, "")
        significant = pc.utf8_ltrim(digits, "0")
        zeros = pc.subtract(pc.utf8_length(digits), pc.utf8_length(significant))
        power = pc.if_else(pc.equal(exponent, ""), "0", pc.utf8_ltrim(exponent, "+")).cast(pa.int32())
        power = pc.subtract(pc.add(power, pc.utf8_length(whole)), pc.add(zeros, 1))
        rest = pc.utf8_rtrim(pc.utf8_slice_codeunits(significant, 1), "0")
        rest = pc.if_else(pc.equal(rest, ""), "0", rest)
        first = pc.utf8_slice_codeunits(significant, 0, 1)
        text = pc.binary_join_element_wise(
            pc.binary_join_element_wise(first, rest, "."), power.cast(pa.string()), "E"
        )
        # Next to zero doubles lie so far apart that two digits come closer than one.
        tiny = pc.less_equal(magnitudes, 1e-322)
        if pc.any(tiny).as_py():
            closest = [("%.1e" % x).replace("e", "E") for x in magnitudes.filter(tiny).to_pylist()]
            text = pc.replace_with_mask(text, tiny, pa.array(closest, pa.string()))
        return text

    def format_doubles(numbers: pa.Array) -> pa.Array:
        """Shortest round-trip rendering of a column of doubles in the JVM style; null stays null."""
        size = pc.abs(numbers)
        text = size.cast(pa.string())
        text = pc.if_else(pc.match_substring(text, "."), text, pc.binary_join_element_wise(text, "0", "."))
        far = pc.and_(pc.is_finite(size), pc.or_(pc.less(size, 1e-3), pc.greater_equal(size, 1e7)))
        far = pc.fill_null(pc.and_(far, pc.greater(size, 0.0)), False)
        if pc.any(far).as_py():
            text = pc.replace_with_mask(text, far, scientific(size.filter(far)))
        text = pc.if_else(pc.is_inf(size), "Infinity", text)
        negative = pa.array(np.signbit(numbers.to_numpy(zero_copy_only=False)))
        text = pc.if_else(negative, pc.binary_join_element_wise("-", text, ""), text)
        return pc.if_else(pc.is_nan(size), "NaN", text)

    return format_doubles


format_doubles = _make_formatter()


def _joiner(sep: str):
    render = _make_formatter()

    @F.arrow_udf(T.StringType())
    def join_doubles(vectors: pa.Array) -> pa.Array:
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy()
        ends = pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32())
        return pc.binary_join(pa.ListArray.from_arrays(ends, render(vectors.flatten())), sep)

    return join_doubles


_JOIN_CSV = _joiner(",")
_JOIN_DEBUG = _joiner(", ")


def _renderable(a: Column) -> Column:
    return a.isNotNull() & ~F.exists(a, lambda x: x.isNull())


def vec_to_csv(a: Column | str) -> Column:
    """Coordinates joined by commas, no spaces: ``1.0,1.0E7,1.0E-4``."""
    a = F.col(a) if isinstance(a, str) else a
    return F.when(_renderable(a), _JOIN_CSV(a))


def vec_to_debug(a: Column | str) -> Column:
    """Readable form ``Point(1.0, 2.5)``; an empty vector is ``Point()``."""
    a = F.col(a) if isinstance(a, str) else a
    return F.when(_renderable(a), F.concat(F.lit("Point("), _JOIN_DEBUG(a), F.lit(")")))


def labelled_line(a: Column | str, cluster: Column | str) -> Column:
    """Output text of a labelled point: coordinates, then the cluster id last."""
    cluster = F.col(cluster) if isinstance(cluster, str) else cluster
    return F.concat(vec_to_csv(a), F.lit(","), cluster.cast("string"))
