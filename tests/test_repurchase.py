"""Repeat purchase predictions: quality on later orders, and no look into the future."""

import os

import numpy as np
import pandas as pd
import pytest

from tests.conftest import data_root, duck
from tillroll.plans import repurchase


def test_predictions_rank_persons_and_are_calibrated(spark):
    folder = os.path.join(data_root(), "sf0.1")
    got = {r.customer_unique_id: r.p_repeat for r in repurchase.repeat_purchase_model_query(spark, folder).collect()}
    labels = dict(duck(folder, repurchase.REPEAT_PURCHASE_LABELS_SQL))
    assert got.keys() == labels.keys()
    p, y = np.array([got[k] for k in labels]), np.array(list(labels.values()))
    ranks = pd.Series(p).rank().to_numpy()
    auc = (ranks[y == 1].sum() - y.sum() * (y.sum() + 1) / 2) / (y.sum() * (len(y) - y.sum()))
    print("area", auc, "mean", p.mean(), "share", y.mean())
    assert auc >= 0.67 and abs(p.mean() - y.mean()) <= 0.06
