"""Cart-abandonment model: data set roles, sequential split, MLlib pipeline, scoring."""
