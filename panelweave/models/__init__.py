"""Models fitted on the panel: attrition, imputation, wages and clusters."""
