"""Spark SQL expressions over ``ARRAY<DOUBLE>`` vectors."""


def dot(left: str, right: str, rank: int) -> str:
    """Build a dot product expression, unrolled so that it stays in whole-stage codegen."""
    return (
        "("
        + " + ".join(["0D", *(f"{left}[{i}] * {right}[{i}]" for i in range(rank))])
        + ")"
    )


def l2_norm(vector: str) -> str:
    """Build a Euclidean norm expression that avoids overflow and underflow from squaring."""
    return f"aggregate({vector}, 0D, (so_far, x) -> hypot(so_far, x))"
