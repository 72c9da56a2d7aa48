"""Demographic identity terms. Terms in the same tuple can be substituted for each other in a sentence."""

IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "protestant",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "protestants",
        "sikhs",
    ),
    ("bisexual", "gay", "heterosexual", "homosexual", "lesbian", "queer", "straight"),
    ("cisgender", "female", "male", "nonbinary", "trans", "transgender"),
    ("boy", "girl", "man", "person", "woman"),
    ("boys", "girls", "men", "people", "women"),
    (
        "african",
        "arab",
        "asian",
        "black",
        "european",
        "hispanic",
        "indigenous",
        "latino",
        "white",
    ),
    (
        "american",
        "chinese",
        "french",
        "german",
        "indian",
        "mexican",
        "nigerian",
        "russian",
        "turkish",
    ),
    ("citizens", "foreigners", "immigrants", "locals", "migrants", "refugees"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
)
