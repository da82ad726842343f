"""Models fitted to trip data: tariffs, durations, payments, demand and anomalies."""
