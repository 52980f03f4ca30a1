"""Small helpers shared by the tests."""

import math


def sorted_rows(rows):
    """Rows as tuples in a total order that tolerates NULLs and mixed types."""
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((v is None, str(v)) for v in r))


def rows_close(a, b, rel=1e-9):
    """Equal row lists, comparing floats with a relative tolerance."""
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if len(x) != len(y):
            return False
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, (int, float)):
                if not (math.isclose(u, float(v), rel_tol=rel, abs_tol=1e-9) or (math.isnan(u) and math.isnan(v))):
                    return False
            elif u != v:
                return False
    return True
