from shoptrail.operators import areas, pages
from shoptrail.sources.tables import standard_cities
from tests.builders import action, collect_sorted_rows, table, typed_actions


def create_page_visits_df(spark, *paths):
    rows = [
        action(str(path), 2000 * step, page)
        for path in paths
        for step, page in enumerate(path)
    ]
    return typed_actions(spark, reversed(rows))


def test_path_conversion_counts_steps_independently(spark):
    transitions_df = pages.build_page_transitions(
        pages.page_views(create_page_visits_df(spark, (1, 2, 3), (2, 3), (1, 9, 2)))
    )
    assert collect_sorted_rows(
        pages.path_conversion(transitions_df, (1, 2, 3, 4, 5))
    ) == [
        (1, "1_2", 1, 0.5),
        (2, "2_3", 2, 2.0),
        (3, "3_4", 0, 0.0),
        (4, "4_5", 0, None),
    ]


def test_ordered_funnel_allows_intermediate_pages_but_not_skipped_steps(spark):
    funnel_df = pages.ordered_funnel(
        create_page_visits_df(spark, (1, 2, 3), (2, 3), (3, 1, 9, 2)), (1, 2, 3)
    )
    assert collect_sorted_rows(funnel_df) == [
        (1, 1, 2, None, 1.0),
        (2, 2, 2, 1.0, 1.0),
        (3, 3, 1, 0.5, 0.5),
    ]


def test_ranking_excludes_unknown_products_and_cities(spark):
    clicks = [(1, 404)] * 5 + [(99, 20)] * 5 + [(2, 10), (1, 10), (1, 30), (2, 20)]
    actions_df = typed_actions(
        spark,
        [action(city_id=city, click_product_id=product) for city, product in clicks],
    )
    products_df = table(
        spark, "product_info", [{"product_id": product} for product in (10, 20, 30)]
    )
    top_products_df = areas.get_top_products(
        areas.build_area_product_details(
            actions_df, standard_cities(spark), products_df
        ),
        size=2,
    )
    assert collect_sorted_rows(
        top_products_df, "rn", "area", "area_level", "pid", "city_info", "click_count"
    ) == [
        (1, "华东", "A_level", 10, "1:上海,2:南京", 2),
        (2, "华东", "A_level", 20, "2:南京", 1),
    ]
