"""Column names shared by every job.

The survey tables carry one label column and 21 numeric features. Feature
order matters: model vectors, scaler statistics and published records all
follow it.
"""

from __future__ import annotations

# Label column of the survey rows and messages.
LABEL = "Diabetes_binary"

# The 21 survey features, in model order.
FEATURES = [
    "HighBP", "HighChol", "CholCheck", "BMI", "Smoker", "Stroke",
    "HeartDiseaseorAttack", "PhysActivity", "Fruits", "Veggies",
    "HvyAlcoholConsump", "AnyHealthcare", "NoDocbcCost", "GenHlth",
    "MentHlth", "PhysHlth", "DiffWalk", "Sex", "Age", "Education", "Income",
]

# Output fields of the stream scorer.
PROB_COL = "prob_diabetes"
DECISION_COL = "predicted_diabetes"
# Older output messages carry the decision under this key instead.
LEGACY_DECISION_COL = "prediction"

# Class names shown for a decision of 1 and of anything else.
POSITIVE_CLASS_NAME = "DIABETES"
NEGATIVE_CLASS_NAME = "NO_DIABETES"

# Model families in declaration order; earlier wins ties in model selection.
MODEL_ORDER = ["logistic_regression", "random_forest", "gbt", "linear_svc"]

# Columns identifying one landed message.
MESSAGE_KEY = ["kafka_partition", "kafka_offset"]

# Columns identifying a group of held-out scores.
RUN_MODEL = ["run_id", "model_name"]
RUN_MODEL_SPLIT = ["run_id", "model_name", "split"]
