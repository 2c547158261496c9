"""Common given names by which people are found in texts.

Names that are also everyday words or places (Will, Rose, Paris) are left out.
"""

from __future__ import annotations

MEN = """
Aaron Adam Adrian Ahmed Alan Albert Alejandro Alessandro Alex Alexander Alexandre Alfred Ali Andre André Andreas Andrew Andrés Anthony Antoine
Antonio Arthur Benjamin Bernard Bernd Björn Brandon Brian Bruno Carl Carlos Charles Christoph Christophe Christopher Claude Craig Daniel David
Dennis Diego Dieter Dmitri Donald Douglas Edward Emil Eric Erik Ethan Fabian Felix Fernando Florian Francesco Francisco François Frank Franz
Frederick Friedrich Gabriel Gary George Georges Gerald Gerhard Giovanni Giuseppe Gregory Guillaume Hans Harold Harry Heinrich Helmut Henri Henry
Hugo Ibrahim Igor Isaac Ivan Jacob Jacques Jakob James Jan Jason Javier Jean Jeffrey Jens Jeremy Joachim Johann Johannes John Jonas Jonathan Jorge
Joseph José Joshua Juan Julian Julien Justin Jürgen Karl Keith Kenneth Kevin Klaus Kurt Larry Laurent Leon Louis Luca Lucas Ludwig Luis Lukas
Manuel Marc Marco Mario Markus Martin Mateo Matthew Matthias Maurice Maximilian Michael Michel Miguel Mohamed Mohammed Muhammad Nathan Nicholas
Nicolas Nikolai Oliver Olivier Oscar Otto Pablo Pascal Patrick Paul Pedro Peter Philip Philipp Philippe Pierre Rafael Ralph Raymond Richard
Robert Roberto Roger Roland Ronald Ryan Samuel Scott Sebastian Sergei Simon Stefan Stephen Steven Sven Thomas Timothy Tobias Tyler Uwe Victor
Vincent Vladimir Walter Werner William Wolfgang Yusuf Zachary Álvaro Александр Алексей Андрей Антон Борис Виктор Владимир Дмитрий Иван Игорь
Максим Михаил Николай Олег Павел Роман Сергей Юрий
""".split()
WOMEN = """
Agnes Alexandra Alice Alicia Amanda Amélie Amy Ana Andrea Angela Anja Anke Ann Anna Anne Annette Barbara Beatriz Birgit Brenda Brigitte Camille
Carla Carmen Carol Caroline Catherine Cheryl Chiara Christina Christine Claire Clara Claudia Cynthia Céline Deborah Denise Diana Donna Dorothy
Elena Elisabeth Elizabeth Emily Emma Erika Eva Fatima Francesca Françoise Frieda Gabriele Giulia Hannah Heather Heike Helen Helena Inès Ingrid
Irene Isabel Isabelle Jacqueline Janet Janice Jennifer Jessica Joan Johanna Joyce Judith Julia Julie Karen Karin Katharina Katherine Kathleen
Kimberly Laura Lauren Lena Leonie Linda Lisa Lucía Luisa Léa Margaret Maria Marie Marta Martha Martina Mary María Megan Melissa Michelle Monika
Monique Nancy Natalia Nathalie Nicole Nina Nora Olga Olivia Pamela Patricia Paula Petra Pilar Rachel Rebecca Renate Sabine Samantha Sandra Sara
Sarah Sharon Silvia Simone Sofia Sophia Sophie Stefanie Stephanie Susan Susanne Svetlana Sylvie Tatiana Teresa Theresa Ursula Valentina Valérie
Vanessa Véronique Yvonne Élodie Анастасия Анна Вера Екатерина Елена Ирина Мария Наталья Нина Ольга Светлана Татьяна Юлия
""".split()


def any_of(words: list[str]) -> str:
    """A pattern for any of ``words``, longest first, that looks at each letter once."""
    tails: dict[str, list[str]] = {}
    for word in words:
        if word:
            tails.setdefault(word[0], []).append(word[1:])
    options = "|".join(first + any_of(rest) for first, rest in sorted(tails.items()))
    return f"(?:{options}){'?' if '' in words else ''}" if options else ""
