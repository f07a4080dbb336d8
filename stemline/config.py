"""Names shared by every job: payload fields, model slot order and classifier names."""

# Measurement fields of a reading's JSON payload and of the landed table.
PAYLOAD_FEATURES = ("SepalLength", "PetalLength", "SepalWidth", "PetalWidth")

# Slot order of the model's feature vector. It differs from the payload order on
# purpose: saved models depend on it, so it must never change.
SLOT_ORDER = ("PetalLength", "PetalWidth", "SepalLength", "SepalWidth")

# Label column of payloads, landed rows and keyed rows.
LABEL = "flower"

# Keyed-table column names and the payload names they stand for.
KEYED_TO_PAYLOAD = {
    "sepal_length": "SepalLength",
    "sepal_width": "SepalWidth",
    "petal_length": "PetalLength",
    "petal_width": "PetalWidth",
}
PAYLOAD_TO_KEYED = {v: k for k, v in KEYED_TO_PAYLOAD.items()}

# Classifier names accepted by the training job, matched exactly.
CLASSIFIERS = ("DecisionTree", "LogisticRegression", "NaiveBayes", "RandomForest")
DEFAULT_CLASSIFIER = "DecisionTree"

# Columns the models add; the label index and predicted label names are fixed
# because saved models refer to them.
INDEXED_LABEL = "indexedFlower"
FEATURES_COL = "features"
INDEXED_FEATURES = "indexedFeatures"
PREDICTED_LABEL = "predictedLabel"

DEFAULT_SEED = 42
