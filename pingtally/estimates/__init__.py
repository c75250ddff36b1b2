"""Low-cost estimates over long histories, using sampling and fixed-size sketches to cut shuffle."""
