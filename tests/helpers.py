import math


def norm(v, digits: int = 9):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    return v


def rows_of(result) -> list[str]:
    return sorted(repr(tuple(norm(x) for x in r)) for r in result)
