"""Fixed vocabularies shared by the training and serving jobs.

These values define the data model: the label taxonomy, the ordered model
features, and the column names the live flow extractor writes.
"""

from __future__ import annotations

# Original flow label -> attack family; exact, case-sensitive match.
LABEL_FAMILIES: dict[str, str] = {
    "BENIGN": "BENIGN",
    "FTP-Patator": "BRUTE_FORCE",
    "SSH-Patator": "BRUTE_FORCE",
    "DoS Hulk": "DOS_FLOODING",
    "DoS GoldenEye": "DOS_FLOODING",
    "DoS Slowloris": "DOS_SLOW_HTTP",
    "DoS Slowhttptest": "DOS_SLOW_HTTP",
    "DDoS": "DDOS",
    "Portscan": "PORTSCAN",
    "Infiltration - Portscan": "PORTSCAN",
}

# Family of any label not listed above, including NULL.
UNMAPPED = "OTHER"

# Class name of benign traffic; every other predicted class is an attack.
BENIGN = "BENIGN"

# Class name for a model index that has no label.
UNKNOWN = "UNKNOWN"

# Target column of the model-ready table.
TARGET = "attack_category"

# Model features of the labelled flow table, in vector order.
FEATURES: list[str] = [
    "protocol",
    "flow_duration",
    "total_fwd_packets",
    "total_bwd_packets",
    "total_fwd_bytes",
    "total_bwd_bytes",
    "fwd_packet_length_max",
    "packet_length_mean",
    "packet_length_std",
    "flow_iat_mean",
    "flow_bytes_s",
    "flow_packets_s",
    "syn_flag_count",
    "fin_flag_count",
    "rst_flag_count",
    "psh_flag_count",
    "ack_flag_count",
    "down_up_ratio",
    "total_tcp_flow_time",
]

# The two rate columns the extractor writes as text.
RATE_COLUMNS: list[str] = ["flow_bytes_s", "flow_packets_s"]

# Columns of the live extractor's CSV files and flow messages, in file order.
LIVE_COLUMNS: list[str] = [
    "Flow ID",
    "Src IP",
    "Src Port",
    "Dst IP",
    "Dst Port",
    "Protocol",
    "Timestamp",
    "Flow Duration",
    "Total Fwd Packet",
    "Total Bwd packets",
    "Total Length of Fwd Packet",
    "Total Length of Bwd Packet",
    "Fwd Packet Length Max",
    "Packet Length Mean",
    "Packet Length Std",
    "Flow IAT Mean",
    "Flow Bytes/s",
    "Flow Packets/s",
    "SYN Flag Count",
    "FIN Flag Count",
    "RST Flag Count",
    "PSH Flag Count",
    "ACK Flag Count",
    "Down/Up Ratio",
    "Total Connection Flow Time",
    "Label",
]

# The live name of the flow-time column and the name used in training data.
LIVE_FLOW_TIME = "Total Connection Flow Time"
TRAINING_FLOW_TIME = "Total TCP Flow Time"

# Live columns carried as text; all others are numbers.
LIVE_TEXT_COLUMNS: frozenset[str] = frozenset({"Flow ID", "Src IP", "Dst IP", "Timestamp", "Label"})

# Live feature keys whose model name is not their snake-cased form.
LIVE_FEATURE_RENAMES: dict[str, str] = {
    "Total Fwd Packet": "total_fwd_packets",
    "Total Length of Fwd Packet": "total_fwd_bytes",
    "Total Length of Bwd Packet": "total_bwd_bytes",
    "Total Connection Flow Time": "total_tcp_flow_time",
}

# IP protocol numbers named in reports.
PROTOCOL_NAMES: dict[int, str] = {1: "ICMP", 6: "TCP", 17: "UDP"}

# Model parameters of the two detectors.
FOREST_PARAMS = {"numTrees": 50, "maxDepth": 12, "seed": 42, "impurity": "gini", "maxBins": 32}
LOGISTIC_PARAMS = {"maxIter": 50, "regParam": 0.01, "elasticNetParam": 0.0, "family": "multinomial"}
FOREST_GRID = {"maxDepth": [8, 10, 12], "numTrees": [50, 100, 150]}

# Keyed split: a row is trained on when its hash bucket is below the cut.
SPLIT_SEED = 42
SPLIT_TRAIN_BUCKETS = 70
