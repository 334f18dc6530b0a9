"""Device signals: novelty (softened by entropy), rarity, proxy, browser and device-type consistency.

The formulas are this engine's own, each parameterised in config.SignalParams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.config import DEFAULT_CONFIG, EngineConfig
from payrisk.functions.columns import present_text, round4, weighted_mean_of_present


def with_device(df: DataFrame, config: EngineConfig = DEFAULT_CONFIG) -> DataFrame:
    n = F.col("p_dev_n").cast("double")
    same = F.col("p_same_dev").cast("double")
    own = present_text("device_id")
    usable = own.isNotNull() & (F.col("p_dev_n") > 0)
    entropy = F.log2(n) - F.col("p_dev_s") / n
    df = df.withColumns(
        {
            "device_rows": F.when(own.isNotNull(), F.col("p_dev_n")),
            "same_device_rows": F.when(own.isNotNull(), F.col("p_same_dev")),
            "entropy_bits": F.when(usable, F.greatest(entropy, F.lit(0.0))),
        }
    )
    own_br = present_text("browser_type")
    own_dt = present_text("device_type")
    df = df.withColumns(
        {
            "novelty_risk": F.when(usable, F.when(same > 0, F.lit(0.0)).otherwise(F.lit(1.0) / (F.lit(1.0) + F.col("entropy_bits")))),
            "device_rarity_risk": F.when(usable, F.lit(1.0) - same / n),
            "proxy_risk": F.when(F.col("is_proxy_ip"), F.lit(1.0)).when(~F.col("is_proxy_ip"), F.lit(0.0)),
            "browser_risk": F.when(
                own_br.isNotNull() & (F.col("p_br_n") > 0),
                F.when(F.col("p_same_br") > 0, F.lit(0.0)).otherwise(F.lit(1.0)),
            ),
            "device_type_risk": F.when(
                own_dt.isNotNull() & (F.col("p_dt_n") > 0),
                F.when(F.col("p_same_dt") > 0, F.lit(0.0)).otherwise(F.lit(1.0)),
            ),
        }
    )
    parts = [F.col(c) for c in ("novelty_risk", "device_rarity_risk", "proxy_risk", "browser_risk", "device_type_risk")]
    return df.withColumn(
        "device_risk",
        round4(weighted_mean_of_present(parts, config.signals.device_weights, F.lit(config.signals.missing_composite_risk))),
    )
