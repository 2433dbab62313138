"""Analysis parameters. Every constant that changes a published number lives here."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    """Tunable parameters of the analyses; the defaults reproduce the published figures."""

    # Coefficients of variation of one body scan, for lean and fat mass.
    lean_cv: float = 0.01
    fat_cv: float = 0.015
    # z value of a two-sided 95% band.
    z95: float = 1.96
    # Energy in one pound of body fat.
    kcal_per_lb: float = 3500.0
    # Pounds of lean mass per US gallon of water.
    lean_lb_per_gallon: float = 7.4
    # Plausible ceiling on new muscle for a beginner, lb per week.
    muscle_gain_lb_per_week: float = 1.0
    # Fewest complete pairs for a correlation.
    min_corr_pairs: int = 3
    # Pounds per kilogram, with exactly these digits.
    lb_per_kg: float = 2.20462
    # Protein range for muscle hypertrophy, g per kg of body weight per day.
    protein_low_g_per_kg: float = 1.6
    protein_high_g_per_kg: float = 2.2
    # Working sets per muscle per week for hypertrophy.
    weekly_sets_low: float = 10.0
    weekly_sets_high: float = 20.0


DEFAULT = Settings()
