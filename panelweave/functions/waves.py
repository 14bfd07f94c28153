"""SQL expressions for wave labels. A label is four two-digit years: ``06070809`` covers 2006 to 2009."""

from __future__ import annotations

CENTURY = 2000
WAVE_SPAN = 4

FIRST_YEAR = f"({CENTURY} + int(left(wave, 2)))"
LAST_YEAR = f"({CENTURY} + int(right(wave, 2)))"
IN_LABEL_YEARS = f"(survey_year >= {FIRST_YEAR} AND survey_year <= {LAST_YEAR})"

# Year index within the wave: 1 for the label's first year and WAVE_SPAN for its last.
YEAR_OF_WAVE = f"(survey_year - {FIRST_YEAR} + 1)"

DISPLAY_LABEL = f"format_string('%s (%d–%d)', wave, {FIRST_YEAR}, {LAST_YEAR})"
