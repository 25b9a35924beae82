"""The lakehouse layers as DataFrame plans: silver, gold, measures, reports and checks."""
