"""Expected feature column names and order, hard-coded so that a schema change in the library fails the tests."""

FEATURE_FAMILIES = {
    "volume_trend": """
        std_volatility range_volatility volume_5MA volume_14MA volume_28MA volume_56MA volume_84MA volume_14_56MA_diff
        volume_14_84MA_diff volume_28_84MA_diff volume_sum15 volume_sum15_5DMA volume_sum15_10DMA volume_sum15_5DMA_diff
        volume_sum15_10DMA_diff
    """.split(),
    "hourly_volatility": """
        price_change_absolute_H price_change_H price_range_H price_range_8MA price_range_8MA_diff return_vol_8H
        return_vol_8H_diff ret_vol_stddev40H ret_vol_stddev40H_diff volume_vol_stddev40H volume_vol_stddev40H_diff
        range_vol_stddev40H range_vol_stddev40H_diff
    """.split(),
    "hourly_momentum": """
        rsiH rsiH_15MA rsiH_15MA_diff roc8H roc8H_15MA roc8H_15MA_diff
    """.split(),
    "daily_volatility": """
        price_change_absolute_D price_change_D price_range_D price_range_5DMA price_range_5DMA_diff return_vol_5D
        return_vol_5D_diff return_vol_10D return_vol_10D_diff ret_vol_stddev20D ret_vol_stddev20D_diff
        range_vol_stddev20D range_vol_stddev20D_diff
    """.split(),
    "price_trend": """
        price_3Ddiff price_5Ddiff price_10Ddiff price_20Ddiff price_3D20D_diff close_20DMA close_20DMA_diff close_10DMA
        close_10DMA_diff max_30 min_30 max_30_diff min_30_diff
    """.split(),
    "daily_momentum": """
        rsi rsi_15MA rsi_15MA_diff roc roc3 roc5 roc_15MA roc_15MA_diff roc_vol roc_vol3 roc_vol5 roc_vol_15MA
        roc_vol_15MA_diff
    """.split(),
    "directional_index": """
        High_Low High_Close Low_Close TR H_L H_PrevClose PrevClose_L DMplus DMminus DIplus DIminus DX adx
    """.split(),
    "macd": """
        macd macd_15MA macd_15MA_diff
    """.split(),
    "bollinger_bands": """
        bbu bbl bbm bb_spread bb_trend bb_category
    """.split(),
    "money_flow": """
        cmf cmf_15MA cmf_15MA_diff
    """.split(),
}

# The 111 input features, in the order every stored model expects.
MODEL_INPUTS = """
    hour day month volume_5MA volume_14MA volume_28MA volume_56MA volume_84MA volume_14_56MA_diff volume_14_84MA_diff
    volume_28_84MA_diff volume_sum15 volume_sum15_5DMA volume_sum15_10DMA volume_sum15_5DMA_diff volume_sum15_10DMA_diff
    price_change_absolute_H price_change_H price_range_H price_range_8MA price_range_8MA_diff return_vol_8H
    return_vol_8H_diff ret_vol_stddev40H ret_vol_stddev40H_diff volume_vol_stddev40H volume_vol_stddev40H_diff
    range_vol_stddev40H range_vol_stddev40H_diff rsiH rsiH_15MA rsiH_15MA_diff roc8H roc8H_15MA roc8H_15MA_diff
    price_change_absolute_D price_change_D price_range_D price_range_5DMA price_range_5DMA_diff return_vol_5D
    return_vol_5D_diff return_vol_10D return_vol_10D_diff ret_vol_stddev20D ret_vol_stddev20D_diff range_vol_stddev20D
    range_vol_stddev20D_diff price_3Ddiff price_5Ddiff price_10Ddiff price_20Ddiff price_3D20D_diff close_20DMA
    close_20DMA_diff close_10DMA close_10DMA_diff rsi rsi_15MA rsi_15MA_diff roc roc3 roc5 roc_15MA roc_15MA_diff
    High_Low High_Close Low_Close TR H_L H_PrevClose PrevClose_L DMplus DMminus DIplus DIminus DX adx macd macd_15MA
    macd_15MA_diff bbu bbl bbm bb_spread bb_trend bb_category cmf cmf_15MA cmf_15MA_diff max_30 min_30 max_30_diff
    min_30_diff roc_vol roc_vol3 roc_vol5 roc_vol_15MA roc_vol_15MA_diff bench_diff_H bench_diff_D bench_5d bench_20d
    bench_5d_diff bench_20d_diff bench_range_vol minute cd_vol day_of_week day_of_month year
""".split()
